"""The documents in these tests, including the insult, are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import documents, make_labels_df, random_text
from tests.support import collect_sorted


@pytest.fixture
def folder(spark, tmp_path):
    labels = make_labels_df(spark, "toxic", [(None, 1), (1, None)])
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(0)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    long_text = random_text(rng, 100_000)
    rows = [
        (1, f"You idiot. {text}"),
        (2, text),
        (3, text.replace(" ", "\n")),
        (4, f"{text} more"),
        (5, other_text, None, None),
        (5, other_text, None, None),
        (None, f"{other_text} more"),
        (None, "no id"),
        (6, None),
        (7, ""),
        (8, long_text),
    ]
    docs, ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == documents(spark, []).columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]

    assert ids_by_stage["toxicity"] == [None, None, 2, 3, 4, 5, 5, 6, 7, 8]
    assert ids_by_stage["exact_dedup"] == [None, None, 2, 4, 5, 6, 8]
    assert ids_by_stage["ngram_jaccard_join"] == [None, 2, 5, 6, 8]
    # The only document with a null language is far below its branch's token budget, so it is
    # sampled twice.
    assert ids_by_stage["source_mixing"].count(5) == 2 and {5, 8} <= set(
        ids_by_stage["source_mixing"]
    ) - {6}
    assert ids_by_stage["bpe_round_trip"] == ids_by_stage["source_mixing"]


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[:2] == ["doc_id", "n_tokens"] and result.count() == 0
