"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Every stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the Parquet tables
`documents` and `benchmark`. Each stage's output is written to Parquet and read back before the next stage starts.
All stages accept empty input and preserve extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.decontamination import drop_contaminated
from tillmere.llm.kit.frames import store
from tillmere.llm.line_dedup import remove_repeated_lines
from tillmere.llm.mixing import mix_sources
from tillmere.llm.near_dedup import MinMaxHash, drop_near_duplicates
from tillmere.llm.quality import filter_by_quality
from tillmere.llm.queries import TRAINING_MIX, read_table
from tillmere.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text and those rejected by a quality classifier trained on `docs`."""
    return filter_by_quality(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest `doc_id` (nulls last)."""
    return drop_near_duplicates(docs, MinMaxHash(shingle_words=5, percent=80))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, recompute `n_chars`, and drop documents emptied by the removal."""
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    deduped = deduped.filter("n_removed_words = 0 OR text <> ''").select(
        "others.*", "text"
    )
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in docs.columns)
    return deduped.withColumn("n_chars", F.length("text").cast("long")).select(
        *quoted_columns
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix. A null language or source forms its own group."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each stage's intermediate data is freed as soon as its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(keep_last=True):
            docs = store(stage(spark, docs, sf_dir))
    return docs
