import math
import random
from collections import Counter

import pytest

from celltide.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import documents, random_text
from tests.support import collect_sorted


def brute_force_predict(training_data, text):
    """Return the predicted language and its probability. Assumes plain lowercase words."""

    def char_ngrams(word, n):
        return [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]

    def relative_frequencies(items):
        return {item: count / len(items) for item, count in Counter(items).items()}

    word_freqs = {
        lang: relative_frequencies(sample.split())
        for lang, sample in training_data.items()
    }
    ngram_freqs = {lang: {} for lang in training_data}
    for lang, sample in training_data.items():
        for n in range(1, 6):
            ngram_freqs[lang] |= relative_frequencies(
                [g for word in sample.split() for g in char_ngrams(word, n)]
            )

    log_scores = dict.fromkeys(training_data, 0.0)
    for word in text.split():
        backoff = [(ngram_freqs, char_ngrams(word, n)) for n in range(5, 0, -1)]
        for freq_tables, features in [(word_freqs, [word]), *backoff]:
            if known := [
                f for f in features if any(f in table for table in freq_tables.values())
            ]:
                unseen_prob = (
                    min(min(table.values()) for table in freq_tables.values()) / 10
                )
                for lang, table in freq_tables.items():
                    log_scores[lang] += sum(
                        math.log(table.get(f, unseen_prob)) for f in known
                    ) / len(known)
                break
    best_lang = max(sorted(log_scores), key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp(score - log_scores[best_lang]) for score in log_scores.values()
    )


def test_scores_match_brute_force_regardless_of_cache_size(spark, any_size):
    rng = random.Random(0)
    training_data = {
        "aa": random_text(rng, 80, "abcé"),
        "bb": random_text(rng, 60, "bcdß"),
    }
    training_data["cc"] = random_text(rng, 9, "cd")
    training_df = documents(
        spark, [(0, text, lang) for lang, text in training_data.items()]
    )
    texts = [random_text(rng, rng.randint(1, 3), "abcdéßxy") for _ in range(100)]
    texts += training_data["bb"].split()[:20]
    texts += [f"{word} xaby {word} xaby" for word in training_data["aa"].split()[:10]]
    docs_df = documents(spark, list(enumerate(texts)))

    model = fit_language_model(training_df)
    assert len(model.cache) == len(set(" ".join(training_data.values()).split()))
    actual = collect_sorted(identify_languages(docs_df, model))
    expected = [brute_force_predict(training_data, text) for text in texts]
    assert [row[1] for row in actual] == [language for language, _ in expected]
    assert [row[2] for row in actual] == pytest.approx([score for _, score in expected])
    assert (
        collect_sorted(
            identify_languages(docs_df, fit_language_model(training_df, cached_gains=0))
        )
        == actual
    )


def test_uncached_word_is_scored_without_ngram_backoff(spark):
    # Character n-grams alone would classify "abab" as the first language.
    training_rows = [
        (0, "ababab babab ababa " * 9, "first"),
        (1, "xyz " * 30 + "abab", "second"),
    ]
    model = fit_language_model(documents(spark, training_rows), cached_gains=4)
    assert sorted(model.cache["feature"].to_pylist()) == [
        "ababa",
        "ababab",
        "babab",
        "xyz",
    ]
    predictions_df = identify_languages(
        documents(spark, [(0, "abab"), (1, "bababab")]), model
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred") == [
        (0, "second"),
        (1, "first"),
    ]


def test_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        documents(spark, [(0, "same words", "bb"), (1, "same words", "aa")])
    )
    predictions_df = identify_languages(documents(spark, [(0, "same sword")]), model)
    assert collect_sorted(predictions_df) == [(0, "aa", 0.5)]


def test_handles_edge_case_rows_with_small_cache(spark):
    rng = random.Random(1)
    training_rows = [(n, random_text(rng, 50, "abcde"), "first") for n in range(9)]
    training_rows += [(9, random_text(rng, 50, "vwxyz"), "second")]
    training_rows += [(10, "vwx " * 99, None), (11, None, "first")]
    model = fit_language_model(documents(spark, training_rows), cached_gains=20)
    assert model.languages == ("first", "second") and 0 < len(model.cache) <= 20

    long_text = (
        f"{random_text(rng, 1000, 'abcde')} {random_text(rng, 400_000, 'vwxyz')}"
    )
    rows = [(1, None), (2, ""), (3, "12 + 3?"), (4, "ZYXW!"), (4, "ZYXW!")]
    rows += [(None, "bead"), (5, long_text)]
    actual = collect_sorted(identify_languages(documents(spark, rows), model))
    assert [row[1] for row in actual] == [
        "first",
        "und",
        "und",
        "und",
        "second",
        "second",
        "second",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_handles_empty_training_data_and_input(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "word")]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).count() == 0
