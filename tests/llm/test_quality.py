import random
import re
from collections import Counter

import numpy as np

from celltide.llm.isolation_forest import IsolationForest
from celltide.llm.quality import find_best_threshold, classify_quality
from celltide.llm.text_statistics import compute_text_statistics
from tests.llm.support import documents, make_labels_df, random_text, random_words
from tests.support import collect_sorted

BASE_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "#",
        "<é>",
        "𝄞",
        "\u00a0",
        "\x0c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "a a a a a", "a a a a a a", random_text(rng, 500_000, "ab")]
    stats_df = compute_text_statistics(documents(spark, list(enumerate(texts))))
    expected = [(n, *brute_force_counts(text)) for n, text in enumerate(texts)]
    assert collect_sorted(stats_df, "doc_id", *BASE_COUNTS) == expected


def test_isolation_forest_detects_outlier_in_constant_feature():
    inliers = np.random.default_rng(0).uniform(0.4, 0.5, (500, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(inliers, trees=100, tree_size=128, seed=0)
    assert (
        forest.anomaly(np.array([[0.45, 0.45, 0.6]]))[0] > forest.anomaly(inliers).max()
    )


def test_best_threshold_minimizes_errors_and_uses_gap_midpoint():
    assert (
        find_best_threshold(
            [(100, True, 9), (300, False, 4), (400, True, 1), (500, False, 2)]
        )
        == 200
    )


def test_drops_unlabelled_low_quality_text_and_keeps_prose(spark):
    rng = random.Random(1)
    corruptions = [" | ".join, lambda words: "!! ".join(words).upper(), "$$$ ".join]
    texts = [
        (
            corruptions[n % 3](random_words(rng, 80))
            if n % 5 == 0
            else random_text(rng, rng.randint(30, 200))
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 != 0)) for n in range(200)] + [(0, 1), (1, None), (None, 0)]
    docs = documents(spark, list(enumerate(texts)))
    classified_df = classify_quality(docs, make_labels_df(spark, "quality", labels))
    assert collect_sorted(classified_df, "doc_id", "kept") == [
        (n, n % 5 != 0) for n in range(400)
    ]


def test_falls_back_to_exact_rule_thresholds_without_labels(spark):
    def make_text(n_filler_words):
        return " ".join(["a b c d e", *map(str, range(n_filler_words)), "a b c d e"])

    ten_words = "a b c d e f g h i j"
    rows = [
        (1, None),
        (2, ""),
        (3, ten_words[2:]),
        (4, ten_words),
        (4, ten_words),
        (None, ten_words),
    ]
    docs = documents(spark, [*rows, (5, make_text(40)), (6, make_text(39))])
    classified_df = classify_quality(docs, make_labels_df(spark, "quality", []))
    assert [
        doc_id
        for doc_id, kept in collect_sorted(classified_df, "doc_id", "kept")
        if kept
    ] == [None, 4, 4, 5]
    assert classified_df.count() == 8


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            documents(spark, []), make_labels_df(spark, "quality", [(1, 1)])
        ).count()
        == 0
    )
