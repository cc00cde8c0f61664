"""BPE encoding and decoding, with a precompiled lexicon that caches frequent words' token ids."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import (
    distinct,
    interleave,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from celltide.llm.frames import (
    Columns,
    doc_id,
    map_slices,
    store,
    top_k_rows,
    text_or_empty,
)
from celltide.llm.lexicon import Lexicon, compile_lexicon
from celltide.llm.word_bpe import WordBpe
from celltide.storage.filesystem import Folder
from celltide.storage.scratch import new_scratch_path

# Longer words are encoded on the fly, which also bounds the lexicon's size in bytes.
MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class BpeCodec:
    """A BPE tokenizer and the name of its lexicon file, distributed through ``SparkFiles``."""

    rules: WordBpe
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, words_per_text = _pre_tokenize(self.rules, texts)
        unique_words, word_indices = distinct(words)
        cached_ids = Lexicon(SparkFiles.get(self.lexicon_file)).look_up(unique_words)
        is_cache_miss = list_lengths(cached_ids) == 0
        computed_ids = self.rules.merge_all(unique_words.filter(is_cache_miss))
        ids_per_word = interleave(
            is_cache_miss, computed_ids, cached_ids.filter(~is_cache_miss)
        ).take(word_indices)
        text_offsets = np.asarray(ids_per_word.offsets)[
            lengths_to_offsets(words_per_text)
        ]
        return list_array(ids_per_word.flatten(), np.diff(text_offsets))


def build_codec(
    docs_df: DataFrame, tokenizer: WordBpe, max_words: int = 100_000
) -> BpeCodec:
    """Build a codec whose lexicon holds the ``max_words`` most frequent words in the corpus.

    The lexicon is written to shared storage, where all executors can fetch it, including those
    added later. It is only a cache: any lexicon, even an empty one, produces the same token ids.
    """

    def count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
        unique_words, word_indices = distinct(
            _pre_tokenize(tokenizer, batch["text"])[0]
        )
        yield {"word": unique_words, "uses": np.bincount(word_indices)}

    counts_df = map_slices(
        docs_df.select(text_or_empty()), count_words, "word string, uses long"
    )
    counts_df = counts_df.filter(F.octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
    counts_df = store(
        counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts"
    )
    top_words = (
        top_k_rows(counts_df, F.col("uses"), max_words, "word")
        .toArrow()["word"]
        .combine_chunks()
    )
    word_bytes = top_words.cast(pa.binary()).to_pylist()
    token_ids = tokenizer.merge_all(top_words).to_pylist()
    lexicon_bytes = compile_lexicon(dict(zip(word_bytes, token_ids, strict=True)))

    spark = docs_df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "lexicon"))
    # Spark identifies added files by name, so name the file after its unique folder.
    file_name = f"{folder.location.rpartition('/')[2]}.fst"
    folder.write(file_name, lexicon_bytes)
    spark.sparkContext.addFile(f"{folder.qualified()}/{file_name}")
    return BpeCodec(tokenizer, file_name)


def encode_documents(
    docs_df: DataFrame, codec: BpeCodec, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, matching the ``tokenizers`` library.

    No special tokens are added, and texts are neither truncated nor padded. A special token's
    string in a text is encoded as that token. With ``decode_again``, the same pass also returns
    ``decoded``, as :func:`decode_documents` would.

    Null, empty and whitespace-only texts produce no tokens. Document ids are passed through and may
    be null or duplicated. Empty input returns no rows.
    """

    def encode(batch: pa.RecordBatch) -> Iterator[Columns]:
        token_ids = codec.encode(batch["text"])
        decoded = {"decoded": _decode(codec.rules, token_ids)} if decode_again else {}
        yield {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_slices(docs_df.select(doc_id(), text_or_empty()), encode, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``decoded``.

    The tokenizer has no decoder, so tokens, including special ones, are joined with spaces. A null
    list is treated as empty, and null or out-of-vocabulary ids are skipped.
    """

    @F.arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        return _decode(tokenizer, token_ids)

    return encoded_df.select(doc_id(), decode("token_ids").alias("decoded"))


def _pre_tokenize(tokenizer: WordBpe, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return the flattened words and the word count of each text."""
    words = [tokenizer.words(text) for text in texts.to_pylist()]
    return pa.array(list(chain.from_iterable(words)), pa.string()), np.array(
        list(map(len, words))
    )


def _decode(tokenizer: WordBpe, id_lists: pa.ListArray) -> pa.Array:
    token_ids = np.asarray(id_lists.flatten().fill_null(-1))
    is_valid = (token_ids >= 0) & (token_ids < len(tokenizer.tokens))
    lengths = np.bincount(
        lengths_to_parent_indices(list_lengths(id_lists))[is_valid],
        minlength=len(id_lists),
    )
    return pc.binary_join(
        list_array(tokenizer.tokens.take(token_ids[is_valid]), lengths), " "
    )
