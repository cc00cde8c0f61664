"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """anchor block bytes content copy count details digest doc_key domain epoch kept keep_id
    key label leaf n_tokens n_words offset part quality rank row salt score serial speaker total
    toxic""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, padded_rows).repartition(3)
    )


def make_labels_df(spark: SparkSession, label_col: str, rows: list[tuple]) -> DataFrame:
    return make_df(spark, f"doc_id long, {label_col} int", rows)


def random_words(
    rng: random.Random, num_words: int, letters: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, letters: str = ascii_lowercase
) -> str:
    return " ".join(random_words(rng, num_words, letters))
