"""Entry points that run each operator with production settings, called as ``query(spark, folder)``.

``folder`` contains the Parquet tables ``documents``, ``labels`` and ``conversations``. Vocabularies
are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltide.llm.bpe import build_codec, encode_documents
from celltide.llm.chat import render_per_speaker
from celltide.llm.exact_dedup import find_exact_duplicates
from celltide.llm.frames import fold_index
from celltide.llm.jaccard_join import find_near_duplicate_groups
from celltide.llm.language_id import fit_language_model, identify_languages
from celltide.llm.mixing import MixtureConfig, plan_mixture
from celltide.llm.packing import load_tiktoken_encoding, pack_sequences, write_sequences
from celltide.llm.passage_dedup import remove_repeated_passages
from celltide.llm.quality import classify_quality
from celltide.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from celltide.llm.word_bpe import WordBpe
from celltide.storage.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
# Documents have no domain column, so the config maps the numbered sources to three domains.
_SOURCE_NUMBERS = {"web": range(10), "reference": range(10, 16), "books": range(16, 20)}
DEFAULT_MIXTURE_CONFIG = MixtureConfig(
    domains={
        f"src{n}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for n in numbers
    },
    domain_weights={"web": 5, "reference": 3, "books": 2},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    digest = F.col("digest").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, Jaccard similarity >= 0.8)."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 200+ bytes and return per-document counts and a digest of the remainder."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, folder, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", _is_toxicity_holdout(), "score", predicted)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and isolation forest."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classify_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly"
    )


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with its loss mask."""
    return render_per_speaker(read_table(spark, folder, "conversations"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_index(4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixing(
    spark: SparkSession, folder: str, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Return one row per sampled document and epoch, by default for a corpus-sized mixture."""
    return plan_mixture(read_table(spark, folder, "documents"), config).drop("doc_key")


def packed_token_ids(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write and return packed 2,048-token sequences, using ``output_path`` or a scratch path."""
    tokenizer = load_tiktoken_encoding(
        _resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    sequences = pack_sequences(read_table(spark, folder, "documents"), tokenizer)
    return write_sequences(
        sequences, output_path or new_scratch_path(spark, "packed-sequences")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("token_ids")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout set."""
    return fit_toxicity(docs, labels.filter(~_is_toxicity_holdout()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and return the :func:`bpe_round_trip` columns followed by ``token_ids``."""
    codec = build_codec(
        docs, WordBpe(_resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_documents(docs, codec, decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_toxicity_holdout() -> Column:
    return fold_index(5).eqNullSafe(0).alias("held_out")


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "pass tokenizer_dir or set TOKENIZER_DIR to the folder of vocabularies"
        )
    return Path(folder, filename)
