import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from celltide.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from tests.llm.support import documents
from tests.support import collect_sorted


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    sizes = {
        ("en", "a"): 10,
        ("en", "b"): 500,
        ("de", "a"): 500,
        ("en", "c"): 15,
        ("de", "c"): 20,
    }
    leaves = [
        leaf
        for leaf, count in {**sizes, ("en", "muted"): 50}.items()
        for _ in range(count)
    ]
    config = MixtureConfig(
        domains={"a": "web", "b": "web", "c": "books", "muted": "books"},
        domain_weights={"web": 3},
        language_weights={"en": 2},
        source_weights={"muted": 0},
        total_tokens=400,
    )
    docs = documents(spark, [(n, "word", *leaf) for n, leaf in enumerate(leaves)])
    plan = plan_mixture(docs, config)
    # Books can supply only 70 of their 100-token budget, so web supplies 330, two thirds of it in
    # English. Within English, source a can supply only 20 of its 110 tokens, so source b covers
    # the shortfall while German stays at one third.
    assert Counter(collect_sorted(plan, "lang", "source")) == {
        ("en", "a"): 20,
        ("en", "b"): 200,
        ("de", "a"): 110,
        ("en", "c"): 30,
        ("de", "c"): 40,
    }


def test_leaf_samples_shortest_prefix_of_seeded_epochs_that_meets_budget(
    spark, configure
):
    rng = random.Random(0)
    docs = documents(spark, [(n, "x" * rng.randint(1, 30)) for n in range(300)])
    config = MixtureConfig(total_tokens=11_000, max_epochs=3)

    def collect_plan(df, config):
        plan = plan_mixture(df, config, n_tokens=F.length("text"))
        return collect_sorted(plan, "token_offset", "n_tokens", "epoch", "doc_id")

    samples = collect_plan(docs, config)
    *starts, end = accumulate((size for _, size, _, _ in samples), initial=0)
    assert [sample[0] for sample in samples] == starts and starts[-1] < 11_000 <= end
    epochs = [
        [doc_id for _, _, epoch, doc_id in samples if epoch == i] for i in range(3)
    ]
    assert (
        sorted(epochs[0]) == sorted(epochs[1]) == list(range(300))
        and epochs[0] != epochs[1]
    )
    assert 0 < len(set(epochs[2])) == len(epochs[2]) < 300

    assert collect_plan(docs, replace(config, seed=1)) != samples
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.celltide.blockRows", 5)
    assert collect_plan(docs.repartition(7), config) == samples


def test_handles_edge_case_rows_and_budget_larger_than_corpus(spark):
    valid_rows = [(1, "a b", None, None), (2, "c", "en", None), (2, "c", None, "en")]
    valid_rows += [(None, "d " * 10**6)]
    docs = documents(spark, [*valid_rows, (3, "e"), (3, "e"), (4, None), (5, " ")])
    mixed = mix_documents(docs, MixtureConfig(total_tokens=10**12))
    assert mixed.columns == docs.columns
    assert Counter(collect_sorted(mixed, "doc_id", "lang", "source")) == {
        (1, None, None): 2,
        (2, "en", None): 2,
        (2, None, "en"): 2,
        (None, "en", "web"): 2,
        (3, "en", "web"): 4,
    }


def test_duplicate_rows_are_shuffled_independently(spark, any_size):
    docs = documents(spark, [(None, "flood")] * 300 + [(n, "word") for n in range(300)])
    mixed = collect_sorted(
        mix_documents(docs, MixtureConfig(total_tokens=300)), "text", "doc_id"
    )
    assert len(mixed) == 300 and 120 < mixed.count(("flood", None)) < 180
    plan = plan_mixture(docs.repartition(7), MixtureConfig(total_tokens=300))
    assert collect_sorted(plan, "doc_id") == [(doc_id,) for _, doc_id in mixed]


def test_budget_is_redistributed_when_many_equal_sources_are_exhausted(spark):
    small = [(n, "word", "en", f"small {n}") for n in range(50)]
    large = [(n, "word", "en", f"large {n % 2}") for n in range(50, 450)]
    plan = plan_mixture(
        documents(spark, small + large), MixtureConfig(total_tokens=400)
    )
    assert Counter(collect_sorted(plan, "leaf_budget")) == {(2,): 100, (150,): 300}


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(documents(spark, []), MixtureConfig()).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(language_weights={"en": -1})
