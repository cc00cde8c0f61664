"""Integration tests for the LLM queries against the recorded tables."""

import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from celltide.llm import queries, statements
from tests.llm.test_passage_dedup import brute_force_dedup as brute_force_passages
from tests.llm.test_quality import BASE_COUNTS, brute_force_counts
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def docs(tables):
    return (
        pq.read_table(Path(tables, "documents.parquet")).sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def labels(tables):
    return {
        row["doc_id"]: row
        for row in pq.read_table(Path(tables, "labels.parquet")).to_pylist()
    }


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def fraction_true(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, statements.EXACT_DUPLICATES_SQL),
        (queries.ngram_jaccard_join, statements.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["exact", "near"],
)
def test_dedup_queries_match_reference_sql(spark, tables, duck, query, statement):
    assert_same_rows(
        query(spark, tables).toArrow(), duck.sql(statement).to_arrow_table()
    )


def test_passage_dedup_matches_brute_force(spark, tables, docs):
    results = brute_force_passages([(row["doc_id"], row["text"]) for row in docs], 200)
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in results
    ]
    assert collect_sorted(queries.suffix_array_dedup(spark, tables)) == expected


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, tables, labels
):
    predictions = queries.toxicity(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert (
        fraction_true(row.predicted for row in held_out if labels[row.doc_id]["toxic"])
        > 0.8
    )
    assert (
        fraction_true(
            row.predicted for row in held_out if not labels[row.doc_id]["toxic"]
        )
        < 0.02
    )


def test_quality_counts_match_brute_force_and_predictions_match_labels(
    spark, tables, docs, labels
):
    actual = collect_sorted(
        queries.quality_rules(spark, tables), "doc_id", "kept", *BASE_COUNTS
    )
    assert [row[2:] for row in actual] == [
        brute_force_counts(row["text"]) for row in docs
    ]
    assert (
        fraction_true(
            kept == labels[doc_id]["quality"]
            for doc_id, kept, *_ in actual
            if doc_id in labels
        )
        > 0.97
    )


def test_language_id_accuracy_on_held_out_documents(spark, tables, docs):
    predictions = collect_sorted(
        queries.language_id(spark, tables), "doc_id", "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    pairs = zip(predictions, docs, strict=True)
    assert (
        fraction_true(
            lang_pred == doc["lang"]
            for (_, held_out, lang_pred), doc in pairs
            if held_out
        )
        > 0.98
    )


def test_loss_covers_every_non_system_turn_exactly_once(spark, tables, duck):
    formatted_df = queries.chat_formatting(spark, tables)
    expected = duck.sql(
        """SELECT conv_id, role, sum(length(text || '<|im_end|>')) FROM conversations
           WHERE role <> 'system' GROUP BY ALL ORDER BY ALL"""
    )
    assert (
        collect_sorted(formatted_df, "conv_id", "speaker", "n_loss_chars")
        == expected.fetchall()
    )


def test_mixture_matches_configured_domain_weights(spark, tables):
    leaves = queries.source_mixing(spark, tables).select(
        "domain", "lang", "source", "leaf_budget"
    )
    budgets = dict(leaves.distinct().groupBy("domain").sum("leaf_budget").collect())
    actual_weights = {
        domain: 10 * budget / sum(budgets.values())
        for domain, budget in budgets.items()
    }
    assert actual_weights == pytest.approx(
        queries.DEFAULT_MIXTURE_CONFIG.domain_weights, abs=0.01
    )


def test_every_document_is_packed_with_minimal_padding(spark, tables, docs):
    sequences = (
        queries.packed_token_ids(spark, tables).select("doc_ids", "n_tokens").collect()
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        row["doc_id"] for row in docs
    }
    assert fraction_true(row.n_tokens / 2048 for row in sequences) > 0.99


def test_token_digests_match_reference_tokenizer(spark, tables, docs, vocabularies):
    reference = Tokenizer.from_file(str(vocabularies / queries.WORD_VOCABULARY))
    expected = []
    for row in docs:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted(queries.bpe_round_trip(spark, tables)) == expected
