"""Convert raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of input tables. Every stage but the last preserves its input columns,
including any extra ones. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from celltide.llm.exact_dedup import drop_exact_duplicates
from celltide.llm.jaccard_join import drop_near_duplicates
from celltide.llm.mixing import mix_documents
from celltide.llm.queries import (
    DEFAULT_MIXTURE_CONFIG,
    read_table,
    tokenize_documents,
    train_toxicity_model,
)
from celltide.llm.toxicity import drop_toxic
from celltide.storage.scratch import new_scratch_path, temporary_intermediates


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text has a toxicity score of 0.5 or more. Null text is treated as empty."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Texts with no words never match and are kept, but identical rows are still deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the mixture weights, dropping texts with no words.

    A null language or source forms its own group, and duplicate rows are counted separately.
    """
    return mix_documents(docs, DEFAULT_MIXTURE_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and digests for every row, including duplicates. Null text has no tokens."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the final stage's output.

    Each stage's output is written to shared storage as Parquet and read back by the next stage,
    so losing an executor never causes an earlier stage to be recomputed.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        output_path = f"{scratch_dir}/{stage_number}-{name}"
        with temporary_intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
