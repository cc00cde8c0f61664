"""Lowercase, byte-level BPE tokenization with an end-of-word suffix."""

import json
import re
import unicodedata
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from celltide.llm.arrays import interleave, list_array, get_string_buffers

_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Latin, Greek, Cyrillic and general punctuation: blocks for which the Unicode tables of Python and
# the tokenizers library agree on letters, case and composition.
FAST_PATH_CHARACTERS = (
    "".join(map(chr, [*range(0x0530), *range(0x1E00, 0x2070)])) + "€™"
)
# Maximum word length in bytes for vectorized merging, which needs one pass per merge.
SHORT_WORD_BYTES = 32


class WordBpe:
    """Pre-tokenizer, merge rules and vocabulary loaded from a compatible ``tokenizer.json``."""

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        normalizer_steps = (spec["normalizer"] or {}).get("normalizers")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        if not word_suffix or normalizer_steps != _NORMALIZER or spec["decoder"]:
            raise ValueError(
                f"{path} is not a lower-case BPE vocabulary with word ends"
            )

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._inner = [vocab[char] for char in _byte_level_alphabet()]
        self._final = [vocab[char + word_suffix] for char in _byte_level_alphabet()]
        self._ranks = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])
        }
        self._merged = [vocab[a + b] for a, b in model["merges"]]
        pair_keys = np.array([a << 32 | b for a, b in self._ranks])
        self._pair_order = np.argsort(pair_keys)
        self._sorted_pairs = pair_keys[self._pair_order]

        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._markers = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        )
        self._unsettled = re.compile(f"[^{re.escape(FAST_PATH_CHARACTERS)}]")
        self._settled_words = re.compile(
            re.sub(r"\\p\{\w+\}|\\s", _expand_fast_path_class, pattern)
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def words(self, text: str) -> list[str]:
        """Split a text into normalized words. Special tokens are kept verbatim as words."""
        words = []
        for part in self._markers.split(text):
            if part in self._special:
                words.append(part)
            elif self._unsettled.search(part):
                splits = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words.extend(word for word, _ in splits)
            else:
                # Fast path. Replace capital sigma first: the tokenizer has no final-sigma rule.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words.extend(self._settled_words.findall(lowered))
        return words

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Batch equivalent of :meth:`merge`."""
        is_special = np.asarray(
            pc.is_in(words, pa.array(list(self._special), pa.string()))
        )
        needs_fallback = is_special | (
            np.asarray(pc.binary_length(words)) > SHORT_WORD_BYTES
        )
        vectorized_ids = self._merge_side_by_side(words.filter(~needs_fallback))
        fallback_ids = pa.array(
            map(self.merge, words.filter(needs_fallback).to_pylist()),
            vectorized_ids.type,
        )
        return interleave(needs_fallback, fallback_ids, vectorized_ids)

    def merge(self, word: str) -> list[int]:
        """Return a word's token ids by repeatedly merging the lowest-rank pair, leftmost first.

        A heap of pairs over a linked list of symbols keeps this O(n log n) for very long words.
        """
        if word in self._special:
            return [self._special[word]]
        data, get_rank = word.encode(), self._ranks.get
        # The trailing None is a sentinel for both ends, since index -1 wraps around to it.
        symbols = [
            *map(self._inner.__getitem__, data[:-1]),
            self._final[data[-1]],
            None,
        ]
        next_links = list(range(1, len(data) + 2))
        prev_links = list(range(-1, len(data)))
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, index) for index, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged_id = symbols[left] = self._merged[rank]
            symbols[right] = None
            prev_index = prev_links[left]
            next_index = next_links[right]
            next_links[left], prev_links[next_index] = next_index, left
            if (rank := get_rank((symbols[prev_index], merged_id))) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged_id, symbols[next_index]))) is not None:
                heappush(heap, (rank, left))
        return [symbol for symbol in symbols if symbol is not None]

    def _merge_side_by_side(self, words: pa.Array) -> pa.ListArray:
        """Concatenate the words and merge each word's lowest-rank pair on every vectorized pass."""
        data, offsets = get_string_buffers(words)
        symbols = np.take(self._inner, data)
        merged_ids = np.array(self._merged)
        sep_id = len(self.tokens)
        symbols[offsets[1:] - 1] = np.take(self._final, data[offsets[1:] - 1])
        symbols = np.insert(symbols, offsets, sep_id)
        ranks = self._rank_pairs(symbols, np.roll(symbols, -1))
        while True:
            sep_indices = np.flatnonzero(symbols == sep_id)
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), sep_indices
            )
            left = best_pairs[best_pairs >> 32 < len(merged_ids)] & 0xFFFFFFFF
            if not len(left):
                return list_array(
                    symbols[symbols != sep_id].astype(np.int32),
                    np.diff(sep_indices) - 1,
                )
            symbols[left] = merged_ids[ranks[left]]
            symbols = np.delete(symbols, left + 1)
            ranks = np.delete(ranks, left + 1)
            left -= np.arange(len(left))
            for changed in (left - 1, left):
                ranks[changed] = self._rank_pairs(
                    symbols[changed], symbols[changed + 1]
                )

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``len(self._merged)`` if it has no merge rule."""
        pairs = pa.array(left << 32 | right).dictionary_encode()
        unique_pairs = np.asarray(pairs.dictionary)
        indices = np.searchsorted(self._sorted_pairs, unique_pairs).clip(
            max=len(self._merged) - 1
        )
        has_rule = self._sorted_pairs[indices] == unique_pairs
        return np.where(has_rule, self._pair_order[indices], len(self._merged))[
            pairs.indices
        ]


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else one from U+0100 upward."""
    substitutes = map(chr, range(0x100, 0x200))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _expand_fast_path_class(character_class: re.Match) -> str:
    """Expand a Unicode character class into the lowercased fast-path characters it matches."""
    return re.escape(
        "".join(regex.findall(character_class[0], FAST_PATH_CHARACTERS.lower()))
    )
