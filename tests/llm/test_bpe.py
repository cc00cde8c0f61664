import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from celltide.llm.bpe import build_codec, decode_documents, encode_documents
from celltide.llm.lexicon import Lexicon, compile_lexicon
from celltide.llm.word_bpe import FAST_PATH_CHARACTERS, WordBpe
from tests.llm.support import documents, random_text
from tests.support import make_df, sort_rows, collect_sorted


@pytest.fixture(scope="module")
def rules(vocabularies):
    return WordBpe(vocabularies / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabularies):
    return Tokenizer.from_file(str(vocabularies / "word_bpe_49k.json"))


def assert_same_token_ids(bpe, reference_tokenizer, text):
    words = bpe.words(text)
    expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert [token for word in words for token in bpe.merge(word)] == expected, ascii(
        text
    )
    assert bpe.merge_all(pa.array(words, pa.string())).flatten().to_pylist() == expected


def build_lexicon(directory, entries):
    (directory / "words.fst").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "words.fst"))


WORD_STRATEGY = st.text("abé", min_size=1, max_size=5)
EDGE_CASE_STRATEGY = st.sampled_from(
    ["<|endoftext|>", "<|startoftext|>", "'LL", "ΑΣ ", "aaa"]
)


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 2), min_size=1, max_size=3)),
    st.lists(WORD_STRATEGY),
)
def test_fst_lookup_matches_dict_lookup(tmp_path_factory, entries, extra_words):
    encoded_entries = {word.encode(): ids for word, ids in entries.items()}
    lexicon = build_lexicon(tmp_path_factory.mktemp("lexicon"), encoded_entries)
    words = [*extra_words, *entries]
    actual = lexicon.look_up(pa.array(words, pa.string()))
    assert actual.to_pylist() == [entries.get(word, []) for word in words]


def test_fst_shares_common_suffixes(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # One arc per stem, one per suffix character, and one for the end of the word.
    assert build_lexicon(tmp_path, entries).n_arcs == 3 + 5 + 1


def test_fast_path_characters_match_reference_tokenizer(rules, library):
    rng = random.Random(0)
    combining_marks = [
        c
        for c in FAST_PATH_CHARACTERS
        if "\u0300" <= c < "\u0370" or "\u0483" <= c < "\u048a"
    ]
    for c in FAST_PATH_CHARACTERS:
        stacked_marks = "".join(rng.choices(combining_marks, k=3))
        assert_same_token_ids(
            rules, library, f"a{c}b A{c} 1{c}{c}! {c}\u0301 {c}{stacked_marks}"
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | EDGE_CASE_STRATEGY))
def test_arbitrary_text_matches_reference_tokenizer(rules, library, parts):
    assert_same_token_ids(rules, library, "".join(parts))


@pytest.mark.parametrize("max_words", [0, 50])
def test_documents_round_trip_regardless_of_lexicon_size(
    spark, rules, library, max_words
):
    rng = random.Random(0)
    rows = [(n, random_text(rng, 40, "aenst")) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, " \n"),
        (63, "It's 42 中文 <|endoftext|>"),
        (None, "É!"),
    ]
    rows += [(None, "É!"), (64, "ab" * 50_000), (65, "the long text " * 200_000)]
    docs_df = documents(spark, rows)
    encoded_df = encode_documents(
        docs_df, build_codec(docs_df, rules, max_words), decode_again=True
    )

    token_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    decoded_texts = library.decode_batch(token_ids, skip_special_tokens=False)
    doc_ids = [doc_id for doc_id, _ in rows]
    assert collect_sorted(encoded_df) == sort_rows(
        zip(doc_ids, token_ids, decoded_texts, strict=True)
    )


def test_decoding_skips_invalid_token_ids(spark, rules, library):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 49407])]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, token_ids array<int>", rows), rules
    )
    expected = library.decode([320, 10**6, 49407], skip_special_tokens=False)
    assert collect_sorted(decoded_df) == [(1, ""), (2, ""), (3, expected)]


def test_empty_input_returns_no_rows(spark, rules):
    docs_df = documents(spark, [])
    assert encode_documents(docs_df, build_codec(docs_df, rules)).count() == 0


def test_rejects_unsupported_vocabulary_type(vocabularies):
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(vocabularies / "byte_bpe_50k.json")
