"""Minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Words with a common prefix share states. Ids are emitted on the earliest arc that determines them,
so suffixes with the same spelling and tokenization also share states.

The compiled form is a single int32 array: the number of arcs, the start state, the sorted arc keys
(``state * 257 + label``), the arc targets, the output offsets and the outputs.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from celltide.llm.arrays import list_array, concat_ranges, get_string_buffers

_END_OF_WORD = 256
_NUM_LABELS = 257
_INT32_DTYPE = "<i4"

Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the transducer bottom-up, deduplicating states with identical arcs."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for next_byte, group in groupby(
            entries, lambda entry: entry[0][depth : depth + 1]
        ):
            child_entries = list(group)
            common_ids = commonprefix([ids for _, ids in child_entries])
            target = (
                build_state(child_entries, depth + 1, len(common_ids))
                if next_byte
                else 0
            )
            arcs.append(
                (
                    next_byte[0] if next_byte else _END_OF_WORD,
                    target,
                    common_ids[n_emitted:],
                )
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in ids_by_word.items()), 0, 0
    )
    keys, targets, offsets, outputs = [], [], [0], []
    for arcs, state in states.items():
        for label, target, output in arcs:
            keys.append(state * _NUM_LABELS + label)
            targets.append(target)
            outputs.extend(output)
            offsets.append(len(outputs))
    return np.array(
        [len(keys), start_state, *keys, *targets, *offsets, *outputs], _INT32_DTYPE
    ).tobytes()


class Lexicon:
    """A compiled transducer, memory-mapped so that tasks on the same machine share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, _INT32_DTYPE, "r"))
        self.n_arcs, self._start = data[:2].tolist()
        section_ends = np.cumsum([self.n_arcs, self.n_arcs, self.n_arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = np.split(
            data[2:], section_ends
        )

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or an empty list if unknown. Vectorized across words."""
        data, offsets = get_string_buffers(words)
        labels = np.insert(data.astype(np.int32), offsets[1:], _END_OF_WORD)
        active_words = np.arange(len(words) if self.n_arcs else 0)
        cursor = offsets[active_words] + active_words
        state = np.full(len(active_words), self._start, np.int32)
        accepted = np.zeros(len(words), bool)
        emitting_words = [active_words[:0]]
        emitting_arcs = [active_words[:0]]
        while len(active_words):
            lookup_keys = state * _NUM_LABELS + labels[cursor]
            arcs = np.searchsorted(self._keys, lookup_keys).clip(max=self.n_arcs - 1)
            found = self._keys[arcs] == lookup_keys
            at_end = labels[cursor] == _END_OF_WORD
            has_output = found & (self._offsets[arcs + 1] > self._offsets[arcs])
            emitting_words.append(active_words[has_output])
            emitting_arcs.append(arcs[has_output])
            accepted[active_words[found & at_end]] = True
            still_active = found & ~at_end
            active_words = active_words[still_active]
            cursor = cursor[still_active] + 1
            state = self._targets[arcs[still_active]]

        word_indices = np.concatenate(emitting_words)
        arcs = np.concatenate(emitting_arcs)
        order = np.argsort(word_indices, kind="stable")
        word_indices = word_indices[order]
        arcs = arcs[order]
        output_sizes = (self._offsets[arcs + 1] - self._offsets[arcs]) * accepted[
            word_indices
        ]
        lengths = np.bincount(word_indices, output_sizes, len(words)).astype(np.int64)
        return list_array(
            self._outputs[concat_ranges(self._offsets[arcs], output_sizes)], lengths
        )
