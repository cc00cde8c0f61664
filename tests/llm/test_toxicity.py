"""The insults and threats in these tests are synthetic examples that exercise the grammar."""

import random

import numpy as np
import pyarrow as pa
import pytest

from celltide.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from celltide.llm.transducers import Transducer
from tests.llm.support import documents, make_labels_df, random_words
from tests.support import collect_sorted

DEFAULT_MODEL = ToxicityModel()


def score(text, model=DEFAULT_MODEL):
    return model.score(pa.array([text]))[0]


def test_composition_chains_transducers_and_sums_weights():
    mask_alternate = Transducer(
        False, lambda is_odd, symbol: (not is_odd, symbol * is_odd, 0.5)
    )
    weight_ones = Transducer(None, lambda state, symbol: (state, symbol, 10 * symbol))
    table = mask_alternate.compose(weight_ones).tabulate([0, 1])
    assert table.weigh(np.array([1, 1, 1, 0])).tolist() == [0.5, 10.5, 0.5, 0.5]


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("No, idiot, go.", "He is no idiot."),
        ("Not nice but an idiot.", "Not really an idiot."),
        ("She said so. What a moron!", "She said that he was a moron."),
        ('"Fine" is all, moron.', 'The word "moron" is rude.'),
        ("You’re such trash.", "Take out the trash."),
        ("You are trash.", "Thank you. Trash goes here."),
        ("I will kill you.", "I will kill the process."),
        ("We will hurt you.", "We will never hurt you."),
        ("Ich werde dich töten, du Idiot.", "Du bist kein Idiot."),
    ],
)
def test_score_depends_on_clause_context(toxic, harmless):
    assert score(harmless) < 0.5 <= score(toxic)


def test_state_does_not_leak_between_texts():
    texts = ['he said " not', "idiot", "", "you"]
    assert DEFAULT_MODEL.score(pa.array(texts)).tolist() == pytest.approx(
        list(map(score, texts))
    )


def test_fit_learns_new_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    vocabulary = random_words(rng, 60, "abcdefgh")

    def make_text(*extra_words):
        return " ".join(
            rng.sample(
                [*rng.choices(vocabulary, k=40), *extra_words], 40 + len(extra_words)
            )
        )

    clean = [make_text() for _ in range(150)]
    toxic = [
        make_text(f"zorb{rng.choice('iou')}{rng.choice('mnt')}", "quux")
        for _ in range(25)
    ]
    duplicates = [make_text("quux", "marmalade")] * 30
    rows = list(enumerate(clean + toxic + duplicates))
    labels = [(n, int(n >= len(clean))) for n, _ in rows] + [
        (0, None),
        (None, 1),
        (200, 0),
    ]
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, "toxic", labels))
    assert {"zorb", "quux "} <= set(model.insults)
    assert (
        min(
            score(make_text("zorbly", "zorbs"), model),
            score(make_text("quux", "quux"), model),
        )
        > 0.5
    )
    assert (
        max(score(make_text("marmalade", "marmalade"), model), score("", model)) < 0.5
    )


def test_scores_and_filters_edge_case_rows_without_labels(spark):
    long_text = "calm words. " * 300_000
    rows = [(1, None), (2, ""), *[(3, "you idiot"), (None, "hello")] * 2]
    docs = documents(
        spark, [*rows, (4, long_text), (5, long_text + "You utter moron.")]
    )
    model = fit_toxicity(docs, make_labels_df(spark, "toxic", []))
    predictions = [
        (doc_id, toxicity >= 0.5)
        for doc_id, toxicity in collect_sorted(score_toxicity(docs, model))
    ]
    assert [doc_id for doc_id, is_toxic in predictions if is_toxic] == [3, 3, 5]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [(None,), (None,), (1,), (2,), (4,)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    model = fit_toxicity(docs, make_labels_df(spark, "toxic", [(1, 1)]))
    assert score_toxicity(docs, model).count() == 0
