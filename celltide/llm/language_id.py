"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word backs off to the mean log frequency of its known character n-grams, using the
longest n-gram length with a match. A language missing a known word or n-gram gets a fixed penalty.

The model stores every word and n-gram of the training texts in two materialized tables. Each task
receives a cache of the most frequent words. Only cache misses are shuffled and joined to the
tables, and each distinct uncached word is scored once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import (
    binary_array,
    distinct,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    get_string_buffers,
    split_words,
)
from celltide.llm.frames import (
    Columns,
    doc_id,
    map_slices,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from celltide.operators.joins import join_dimension
from celltide.operators.skew import get_block_rows

UNDETERMINED = "und"
NGRAM_LENGTHS = (5, 4, 3, 2, 1)
MAX_LANGUAGES = 500
# A feature missing from a language counts as this many times rarer than the table's rarest entry.
ABSENCE_PENALTY = 10

# Log values are stored as fixed-point integers so that sums do not depend on summation order.
_FIXED_POINT_SCALE = 2**26
_MAX_CACHED_WORD_LENGTH = 64
_WORD_SLICE_BYTES = 2**18
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, has_letter boolean, totals array<long>, "
    "uncached array<struct<feature: string, uses: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their training document counts, and the word and n-gram lookup tables.

    Each table has one row per ``feature``. Its ``gains`` array holds the index of each ``language``
    containing the feature and its ``gain``, the log frequency relative to the absence penalty.
    ``cache`` is an in-memory subset of ``words``.
    """

    languages: tuple[str, ...]
    documents: tuple[int, ...]
    words: DataFrame
    grams: DataFrame
    cache: pa.Table


def fit_language_model(docs: DataFrame, cached_gains: int = 500_000) -> LanguageModel:
    """Fit a model on all words and n-grams of the documents with a non-null ``lang``.

    ``cached_gains`` limits the cache size in (word, language) pairs and does not affect results.
    Duplicate rows are each counted, and a null text counts as an empty document. Raises
    ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    labelled_docs = docs.select(F.col("lang").cast("string"), text_or_empty()).dropna(
        subset="lang"
    )
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    language_index = (
        F.array_position(_language_array(tuple(doc_counts)), F.col("lang")).cast("int")
        - 1
    )
    texts = labelled_docs.select(language_index.alias("language"), "text")

    def aggregate_counts(counts: DataFrame, name: str) -> DataFrame:
        totals = counts.groupBy("language", "feature").agg(F.sum("uses").alias("uses"))
        return store(totals, name)

    counts_schema = "language int, feature string, uses long"
    words = aggregate_counts(
        map_slices(texts, _count_words, counts_schema), "word-counts"
    )
    ngrams = aggregate_counts(
        map_slices(words, _count_grams, counts_schema, "feature", _WORD_SLICE_BYTES),
        "gram-counts",
    )
    words = _build_gain_table(words, ["language"])
    ngrams = _build_gain_table(
        ngrams.withColumn("n", F.length("feature")), ["language", "n"]
    )
    cache = _select_words_to_cache(words, cached_gains)
    return LanguageModel(
        tuple(doc_counts),
        tuple(doc_counts.values()),
        words.drop("uses"),
        ngrams.drop("uses"),
        cache,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) per row, using only its full text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. A text in an unknown script gets the language with the most training
    documents. Ties go to the first language in code-point order. Ids are passed through and may be
    null or duplicated. Empty input returns no rows.
    """
    if not model.languages:
        undetermined_cols = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return docs.select(doc_id()).withColumns(undetermined_cols)
    cache = model.cache
    log_priors = [
        round(math.log(doc_count) * _FIXED_POINT_SCALE) for doc_count in model.documents
    ]

    def score_cached_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {"doc_id": batch["doc_id"], **_read(batch["text"], cache, log_priors)}

    partial_scores = map_slices(
        docs.select(doc_id(), text_or_empty()),
        score_cached_words,
        _PARTIAL_SCORES_SCHEMA,
    )
    partial_scores = store(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "readings"
    )
    cache_misses = partial_scores.select("row", F.inline("uncached"))
    word_gains = _compute_word_gains(cache_misses.groupBy("feature").count(), model)
    salt_by = (
        None
        if word_gains.filter(F.col("count") > get_block_rows(cache_misses)).isEmpty()
        else "row"
    )
    matched_words = join_dimension(
        cache_misses, word_gains.drop("count"), ["feature"], salt_by=salt_by
    )
    uncached_gains = store(
        _sum_gains(matched_words, "row").drop("n_known"), "uncached-gains"
    )

    scored_df = partial_scores.join(
        uncached_gains.withColumn("gains", F.map_from_entries("gains")), "row", "left"
    )
    totals = F.transform(
        "totals", lambda total, i: total + F.zeroifnull(F.col("gains")[i])
    )
    scored_df = scored_df.withColumn("totals", totals).withColumn(
        "best", F.array_max("totals")
    )
    max_total = F.col("best")
    has_letter = F.col("has_letter")
    predicted_lang = F.element_at(
        _language_array(model.languages),
        F.array_position("totals", max_total).cast("int"),
    )
    odds = F.transform(
        "totals", lambda total: F.exp((total - max_total) / _FIXED_POINT_SCALE)
    )
    probability = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    return scored_df.select(
        "doc_id",
        F.when(has_letter, predicted_lang).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, probability).otherwise(0.0).alias("score"),
    )


def _language_array(languages: tuple[str, ...]) -> Column:
    return F.lit(list(languages)).cast("array<string>")


def _build_gain_table(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each ``feature`` with its ``gains`` and its total ``uses`` across all languages."""
    totals = counts.groupBy(group_cols).agg(
        F.sum("uses").alias("total"), F.min("uses").alias("least")
    )
    totals, metrics = materialize_with_metrics(
        totals, "totals", rarest=F.min(F.expr("least / total"))
    )
    gain = F.log(
        F.col("uses") / F.col("total") * ABSENCE_PENALTY / (metrics.rarest or 1)
    )
    entry = F.struct(
        "language", F.rint(gain * _FIXED_POINT_SCALE).cast("long").alias("gain")
    )
    # Safe to broadcast: one row per language and n-gram length, and the language count is capped.
    by_feature = counts.join(F.broadcast(totals), group_cols).groupBy("feature")
    gain_table = by_feature.agg(
        F.collect_list(entry).alias("gains"), F.sum("uses").alias("uses")
    )
    return store(gain_table, "gains")


def _select_words_to_cache(words: DataFrame, max_gains: int) -> pa.Table:
    """Select the short words with the most uses per gain entry, in whole log-scale buckets."""
    words = words.filter(F.octet_length("feature") <= _MAX_CACHED_WORD_LENGTH)
    bucket = F.floor(8 * F.log2(F.col("uses") / F.size("gains")))
    bucket_sizes = dict(
        sorted(
            words.groupBy(bucket).agg(F.sum(F.size("gains"))).collect(), reverse=True
        )
    )
    cumulative_sizes = zip(bucket_sizes, accumulate(bucket_sizes.values()), strict=True)
    cached_buckets = [
        bucket_id for bucket_id, n_gains in cumulative_sizes if n_gains <= max_gains
    ]
    return (
        words.filter(bucket.isin(cached_buckets))
        .select("feature", "gains")
        .toArrow()
        .combine_chunks()
    )


def _read(texts: pa.Array, cache: pa.Table, log_priors: list[int]) -> Columns:
    """Sum each text's log priors and cached gains into ``totals``; count its ``uncached`` words."""
    tokens, text_indices = _tokenize(texts)
    words, word_indices = distinct(tokens)
    cache_to_word = np.asarray(pc.index_in(cache["feature"], words).fill_null(-1))
    cached_words = cache_to_word[cache_to_word >= 0]
    gains = cache["gains"].filter(cache_to_word >= 0).combine_chunks()
    entry_words = np.repeat(cached_words, list_lengths(gains))
    entry_languages, entry_gains = map(np.asarray, gains.flatten().flatten())

    text_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    totals = np.tile(np.array(log_priors, np.int64), (len(texts), 1))
    for language_index in np.unique(entry_languages):
        word_gains = np.zeros(len(words), np.int64)
        word_gains[entry_words[entry_languages == language_index]] = entry_gains[
            entry_languages == language_index
        ]
        totals[:, language_index] += np.diff(
            lengths_to_offsets(word_gains[word_indices])[text_offsets]
        )

    is_uncached = ~np.isin(np.arange(len(words)), cached_words)[word_indices]
    pair_keys, counts = np.unique(
        text_indices[is_uncached] * len(words) + word_indices[is_uncached],
        return_counts=True,
    )
    row_indices, uncached_words = np.divmod(pair_keys, len(words))
    uncached_counts = pa.StructArray.from_arrays(
        [words.take(uncached_words), counts], ["feature", "uses"]
    )
    return {
        "has_letter": pc.match_substring_regex(texts, r"\pL"),
        "totals": list_array(totals.ravel(), np.full(len(texts), len(log_priors))),
        "uncached": list_array(
            uncached_counts, np.bincount(row_indices, minlength=len(texts))
        ),
    }


def _compute_word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the ``gains`` of each ``feature``, backing off to its longest known n-grams."""
    is_unscored = F.isnull("gains")

    def store_and_count_unscored(df: DataFrame) -> tuple[DataFrame, int]:
        df, metrics = materialize_with_metrics(
            df, "word-gains", left=F.count_if(is_unscored)
        )
        return df, metrics.left

    word_gains = words.join(model.words, "feature", "left")
    pass_df, n_unscored = store_and_count_unscored(
        word_gains.withColumn("word", F.monotonically_increasing_id())
    )
    pass_dfs = [pass_df]
    for length in NGRAM_LENGTHS:
        if not n_unscored:
            break
        unscored_df = pass_df.filter(is_unscored).drop("gains")
        pass_df, n_unscored = store_and_count_unscored(
            unscored_df.join(
                _compute_ngram_gains(unscored_df, model.grams, length), "word", "left"
            )
        )
        pass_dfs.append(pass_df)
    return reduce(DataFrame.unionByName, pass_dfs).filter(~is_unscored).drop("word")


def _compute_ngram_gains(
    words: DataFrame, ngram_table: DataFrame, length: int
) -> DataFrame:
    """Average the ``gains`` of each ``word``'s known n-grams of the given length, if it has any."""

    def extract_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        ngrams, word_indices = _character_ngrams(batch["feature"], length)
        yield {"word": batch["word"].take(word_indices), "feature": ngrams}

    word_ngrams = map_slices(
        words, extract_ngrams, "word long, feature string", "feature", _WORD_SLICE_BYTES
    )
    lookup_df = ngram_table.filter(F.length("feature") == length)
    matched_ngrams = join_dimension(word_ngrams, lookup_df, ["feature"], salt_by="word")
    # A word's few n-grams are spread across partitions, so map-side aggregation saves nothing.
    gain_sums = _sum_gains(
        matched_ngrams.repartition("word").withColumn("uses", F.lit(1)), "word"
    )
    mean_expr = "struct(entry.language AS language, entry.gain div n_known AS gain)"
    return gain_sums.selectExpr(
        "word", f"transform(gains, entry -> {mean_expr}) AS gains"
    )


def _sum_gains(matched_df: DataFrame, group_col: str) -> DataFrame:
    """Sum ``gains`` weighted by ``uses`` per ``group_col``, with the total uses as ``n_known``."""
    entries = matched_df.select(
        group_col, "uses", F.posexplode("gains").alias("place", "entry")
    )
    per_language = entries.groupBy(group_col, "entry.language").agg(
        F.sum(F.col("uses") * F.col("entry.gain")).alias("gain"),
        F.sum(F.when(F.col("place") == 0, F.col("uses"))).alias("n_known"),
    )
    return per_language.groupBy(group_col).agg(
        F.collect_list(F.struct("language", "gain")).alias("gains"),
        F.sum("n_known").alias("n_known"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase tokens of letters and combining marks."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )


def _character_ngrams(words: pa.Array, length: int) -> tuple[pa.Array, np.ndarray]:
    """Return the character n-grams of the space-padded words, and each n-gram's word index."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    data, _ = get_string_buffers(padded)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    n_chars = np.asarray(pc.utf8_length(padded))
    ngram_counts = np.maximum(n_chars - length + 1, 0)
    char_starts = concat_ranges(lengths_to_offsets(n_chars)[:-1], ngram_counts)
    byte_starts = char_offsets[char_starts]
    byte_lengths = char_offsets[char_starts + length] - char_offsets[char_starts]
    return binary_array(
        data[concat_ranges(byte_starts, byte_lengths)], byte_lengths
    ).cast(pa.string()), lengths_to_parent_indices(ngram_counts)


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    yield _count_by_language(
        batch["language"], *_tokenize(batch["text"]), np.ones(len(batch), np.int64)
    )


def _count_grams(batch: pa.RecordBatch) -> Iterator[Columns]:
    for length in NGRAM_LENGTHS:
        ngrams, word_indices = _character_ngrams(batch["feature"], length)
        yield _count_by_language(
            batch["language"], ngrams, word_indices, np.asarray(batch["uses"])
        )


def _count_by_language(
    languages: pa.Array,
    features: pa.Array,
    parent_indices: np.ndarray,
    weights: np.ndarray,
) -> Columns:
    """Count features by language. ``languages`` and ``weights`` have one value per parent row."""
    (unique_languages, language_indices), (unique_features, feature_indices) = distinct(
        languages
    ), distinct(features)
    pair_keys, pair_indices = np.unique(
        feature_indices * len(unique_languages) + language_indices[parent_indices],
        return_inverse=True,
    )
    return {
        "language": unique_languages.take(pair_keys % len(unique_languages)),
        "feature": unique_features.take(pair_keys // len(unique_languages)),
        "uses": np.bincount(pair_indices, weights[parent_indices]).astype(np.int64),
    }
