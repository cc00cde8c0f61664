"""Quality filtering with two heuristic rules followed by an isolation forest on text statistics."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.frames import doc_id, sample_by_id, store
from celltide.llm.isolation_forest import IsolationForest
from celltide.llm.text_statistics import compute_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Number of equal steps between 0 and 1 in the threshold search grid.
THRESHOLD_STEPS = 1000
# The (numerator, denominator) columns of each ratio feature.
FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_dup_lines", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_upper_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_stutters", "n_words"),
)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    subsample_size: int = 256,
    max_examples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Classify each document by how closely it resembles the documents labelled as good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor). The forest is trained on at most
    ``max_examples`` good documents. The threshold minimizes classification error on *all* labelled
    documents that pass the heuristic rules.

    Returns one row per input row: ``doc_id``, the counts from ``compute_text_statistics``,
    ``base_failed`` (fewer than 10 words, or over 20% of them in repeated n-grams), ``anomaly``
    (0 to 1) and ``kept``.

    A null or empty text has no words and fails the rules. Labels containing a null are ignored,
    and conflicting labels resolve to poor. Duplicate rows and rows with a null id are classified
    normally. With no good examples, ``anomaly`` is 0 and only the rules apply. A document scoring
    exactly the threshold is kept. Empty input returns no rows.
    """
    n_words = F.col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    statistics = store(
        compute_text_statistics(docs).withColumn("base_failed", fails_rules),
        "text-statistics",
    )

    valid_labels = labels.select(
        doc_id(), (F.col("quality").cast("int") == 1).alias("good")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("good").alias("good"))
    labelled = store(
        statistics.filter(~F.col("base_failed")).join(valid_labels, "doc_id"),
        "labelled",
    )
    positives = labelled.filter("good").select(
        "doc_id", _build_features().alias("features")
    )
    examples = [
        row.features for row in sample_by_id(positives, max_examples, seed).collect()
    ]

    anomaly, threshold = F.lit(0.0), THRESHOLD_STEPS
    if examples:
        anomaly = _anomaly_score(
            IsolationForest.grow(np.array(examples), num_trees, subsample_size, seed)
        )
        score_bins = labelled.select(
            _quantize_score(anomaly).alias("step"), "good"
        ).groupBy("step", "good")
        threshold = find_best_threshold(score_bins.count().collect())
    is_inlier = _quantize_score(F.col("anomaly")) <= threshold
    scored = statistics.withColumn("anomaly", anomaly)
    return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)


def find_best_threshold(histogram: list[tuple[int, bool, int]]) -> int:
    """Return the inclusive threshold step that minimizes errors, taking the median of any ties.

    ``histogram`` holds (step, is_good, document count) tuples.
    """
    error_deltas = [0] * (THRESHOLD_STEPS + 1)
    for step, is_good, doc_count in histogram:
        error_deltas[step] += -doc_count if is_good else doc_count
    errors = np.array(list(accumulate(error_deltas)))
    best_steps = np.flatnonzero(errors == errors.min())
    return int(best_steps[len(best_steps) // 2])


def _build_features() -> Column:
    """Build the feature array. Square roots spread small ratios, where good and poor text differ."""
    ratios = (
        F.col(numerator) / F.greatest(denominator, F.lit(1))
        for numerator, denominator in FEATURES
    )
    return F.array(*map(F.sqrt, ratios))


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly_udf(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(np.asarray(features.flatten()).reshape(-1, len(FEATURES)))
        )

    return anomaly_udf(_build_features())


def _quantize_score(score: Column) -> Column:
    return F.ceil(score * THRESHOLD_STEPS)
