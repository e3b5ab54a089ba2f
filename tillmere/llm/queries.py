"""Corpus operators with their production settings, exposed as functions of `(spark, folder)`.

The folder contains the Parquet tables `documents`, `labels`, `embeddings`, `pages` and `benchmark`, each named
`<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmere.llm.capture_index import CaptureIndex
from tillmere.llm.decontamination import report_contamination
from tillmere.llm.language_model import NgramModel
from tillmere.llm.line_dedup import remove_repeated_lines
from tillmere.llm.mixing import MixtureConfig, mix_sources
from tillmere.llm.near_dedup import MinMaxHash, find_near_duplicate_groups
from tillmere.llm.quality import classify_quality
from tillmere.llm.suffix_dedup import remove_repeated_substrings
from tillmere.llm.top_k import PivotIndex, quantise_vector
from tillmere.llm.toxicity import classify_toxicity, train_toxicity_model
from tillmere.llm.warc import read_records, write_archives
from tillmere.sources.scratch import create_scratch_folder

TRAINING_MIX = MixtureConfig(
    domains={
        **dict.fromkeys(("src1", "src2", "src3", "src4"), "news"),
        **dict.fromkeys(("src5", "src6", "src7"), "books"),
        **dict.fromkeys(("src8", "src9"), "science"),
    },
    domain_weights={"web": 50, "news": 20, "books": 15, "science": 15},
    lang_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    corpus_share=0.6,
    max_epochs=2,
    seed=1,
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. Null ids yield null, so they are in no fold and excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is good-quality prose, and whether it passes the filter."""
    return classify_quality(_read_texts(spark, folder)).drop("text")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product, with vectors quantised to steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise_vector("embedding", 64).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20, skip_own_id=True
    )


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the documents."""
    docs = _read_texts(spark, folder).withColumn("held_out", _is_in_fold(0, 10))
    return NgramModel.train(
        docs.filter("NOT held_out"), create_scratch_folder(spark, "language-model")
    ).score(docs)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and 50-word passages that occur earlier in the corpus from each text."""
    return remove_repeated_lines(_read_texts(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), MinMaxHash(shingle_words=3, percent=85)
    )


def deduplicate_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(_read_texts(spark, folder), length=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def build_training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training mix, with one row per document for each epoch that uses it."""
    return mix_sources(read_table(spark, folder, "documents"), TRAINING_MIX)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic, using a model trained on two thirds of the labels."""
    docs = _read_texts(spark, folder)
    held_out = _is_in_fold(1, 3)
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "CAST(toxic AS INT) AS label")
    )
    return classify_toxicity(
        docs.withColumn("held_out", held_out), train_toxicity_model(docs, labels)
    ).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives, then look up each one by URL in the capture index and read it back."""
    pages = read_table(spark, folder, "pages")
    archive_dir = create_scratch_folder(spark, "archive")
    index = CaptureIndex.build(
        write_archives(pages, archive_dir), f"{archive_dir}/index"
    )
    return read_records(index.look_up(pages), archive_dir).selectExpr(
        "page_id",
        "CAST(length(payload) AS LONG) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def find_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-word sequence with a benchmark item, allowing up to two substitutions."""
    return report_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
