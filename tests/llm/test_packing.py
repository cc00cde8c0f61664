import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from celltide.llm.best_fit import best_fit_decreasing
from celltide.llm.packing import (
    SPLIT_PATTERN,
    as_matrices,
    load_tiktoken_encoding,
    pack_sequences,
    write_sequences,
)
from tests.llm.support import documents, random_text


@pytest.fixture(scope="module")
def tokenizer(vocabularies):
    return load_tiktoken_encoding(vocabularies / "byte_bpe_50k.tiktoken")


def extract_segments(table, pad_token_id):
    """Yield (doc_id, offset, token IDs) for each segment, validating positions and padding."""
    for row, ids, positions in zip(table.to_pylist(), *as_matrices(table), strict=True):
        n_tokens = row["n_tokens"]
        assert row["cu_seqlens"][0] == 0 and row["cu_seqlens"][-1] == n_tokens
        assert (ids[n_tokens:] == pad_token_id).all() and not positions[n_tokens:].any()
        bounds = pairwise(row["cu_seqlens"])
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], bounds, strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            yield doc_id, offset, tuple(ids[start:end].tolist())


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidates := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidates))] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(sum(bins, [])) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


def test_written_sequences_contain_every_token_exactly_once(spark, tokenizer, tmp_path):
    rng = random.Random(0)
    rows = [(n, random_text(rng, rng.randint(1, 60))) for n in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, "é𝄞 <|endoftext|>\r\n"),
        (302, "é𝄞 <|endoftext|>\r\n"),
    ]
    rows += [
        (None, " a" * 63),
        (303, "  \n ".join(random_text(rng, 3) for _ in range(20_000))),
    ]
    packed = pack_sequences(
        documents(spark, rows), tokenizer, length=64, pool_tokens=5000
    )
    written = write_sequences(packed, str(tmp_path / "packed"))

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode_ordinary(text or ""), tokenizer.eot_token]
        expected.update(
            (doc_id, i, tuple(ids[i : i + 64])) for i in range(0, len(ids), 64)
        )
    table = pq.read_table(tmp_path / "packed")
    assert Counter(extract_segments(table, tokenizer.eot_token)) == expected
    assert written.select("sequence_id").distinct().count() == len(table)
    assert sum(table["n_tokens"].to_pylist()) > 0.99 * 64 * len(table)


def test_long_texts_without_word_boundaries_match_reference_tokenizer(spark, tokenizer):
    ranks = {
        token: tokenizer.encode_single_token(token)
        for token in tokenizer.token_byte_values()
    }
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    newline_runs = [
        "\n" * n + end
        for n in (1, 2, 4095, 4096, 4097, 4098, 8193)
        for end in ("a", " a", "")
    ]
    texts = ["information" * 20_000, "数据处理,東京。" * 20_000, *newline_runs]
    table = pack_sequences(
        documents(spark, list(enumerate(texts))), tokenizer
    ).toArrow()
    actual = [[] for _ in texts]
    for doc_id, _, segment in sorted(extract_segments(table, tokenizer.eot_token)):
        actual[doc_id] += segment
    assert [ids[:-1] for ids in actual] == list(map(reference.encode_ordinary, texts))


def test_long_single_character_runs_round_trip(spark, tokenizer):
    text = "".join(character * 1_100_000 for character in " a7!\n")
    table = pack_sequences(documents(spark, [(1, text)]), tokenizer).toArrow()
    ids = [
        token
        for *_, segment in sorted(extract_segments(table, tokenizer.eot_token))
        for token in segment
    ]
    assert tokenizer.decode(ids[:-1]) == text


def test_empty_input_returns_no_rows(spark, tokenizer, tmp_path):
    packed = pack_sequences(documents(spark, []), tokenizer)
    assert write_sequences(packed, str(tmp_path / "packed")).count() == 0
    assert as_matrices(pq.read_table(tmp_path / "packed"))[0].size == 0
