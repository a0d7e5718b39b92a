"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridgebeam.runtime import create_small_dataframe

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï çödé 😀 text here\x00", "x" * 5000]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id words spans row c i n label key score kept size digest root start end matches n_words "
    "payload a.b"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(rng: Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words of two to twenty letters."""
    digit_to_letter = str.maketrans("0123456789", "aeioukmrst")
    word_ids = (rng.randrange(vocab_size) for _ in range(count))
    return [
        f"w{word_id}".translate(digit_to_letter) * (1 + word_id % 7 // 6 * 3)
        for word_id in word_ids
    ]


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with IDs 0, 1, ... and conflicting column names."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values sorted by ``doc_id``: scalars for a single column, tuples otherwise."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]
