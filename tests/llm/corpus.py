"""Synthetic test documents: text built from random syllables, and edge-case rows that every operator must handle."""

import random
import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ko ri tu mel an shi do pra ven ul ez é ñi".split()
COMMON_WORDS = "the of and to a in is it on as".split()

# Column names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "rows",
    "block",
    "node",
    "size",
    "seed",
    "words",
    "leaf",
    "others",
    "a.b",
    "Score",
    "removed",
]


class Prose:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        synthetic_words = (
            "".join(self.random.choices(SYLLABLES, k=self.random.randint(2, 4)))
            for _ in range(5_000)
        )
        self.vocabulary = [*COMMON_WORDS, *dict.fromkeys(synthetic_words)]
        self.weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(self.vocabulary)))
        )

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self.weights, k=n_words)

    def line(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def text(self, n_words: int) -> str:
        words, sentences = self.words(n_words), []
        for start in range(0, n_words, 11):
            sentences.append(
                " ".join(words[start : start + 11]).capitalize()
                + self.random.choice([". ", ". ", ".\n"])
            )
        return "".join(sentences).strip()

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = f"edit{self.random.randrange(10**9)}"
        return " ".join(words)


def make_edge_case_rows(text_gen: Prose) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long texts, duplicate rows and duplicate IDs. IDs start at 9,000."""
    duplicate_text = text_gen.text(70)
    null_id_text = text_gen.text(70)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f"),
        (9003, "One"),
        (9004, "ONE"),
        (9005, "Éé 日本語 テキスト \x00 😀 "),
        (9006, text_gen.text(30_000)),
        (9007, "x" * 100_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, text_gen.text(70)),
        (9009, text_gen.text(70)),
        (None, null_id_text),
        (9010, null_id_text),
        (None, None),
        (-5, text_gen.text(70)),
        (2**63 - 2, text_gen.text(70)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS` with their own names as values."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        n_partitions
    )
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
