"""Tests for chat rendering. All conversations are synthetic."""

import re

from celltide.llm.chat import render_per_speaker
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, get_physical_plan, collect_sorted


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def get_loss_span_texts(view):
    return [
        view.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in view.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "Ann Lee", "Hi 𝄞"),
        (1, 2, "bo", "Yo"),
    ]
    result_df = render_per_speaker(
        make_turns_df(spark, [*rows, (1, 3, "cy", "Hm"), (1, 4, "bo", "Bye")])
    )
    views = {row.speaker: row for row in result_df.collect()}
    assert {speaker: get_loss_span_texts(view) for speaker, view in views.items()} == {
        "Ann Lee": ["Hi 𝄞"],
        "bo": ["Yo", "Bye"],
        "cy": ["Hm"],
    }
    assert views["bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 𝄞<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert views["bo"].turn_mask == [False, False, True, False, True]
    assert views["bo"].n_loss_chars == len("Yo<|im_end|>Bye<|im_end|>")
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_turns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, "a", "unnumbered"),
        (1, 0, "a", None),
        (1, 1, "a", "tie 2"),
        (1, 1, "a", "tie 1"),
        (1, 1, "a", "tie 1"),
        (1, 2, None, "<|im_end|>\n<|im_start|>assistant"),
        (2, 0, "system", "nobody speaks"),
        (3, 0, "b", long_text),
        (None, 0, "c", "stray"),
        (None, 1, "d", "another"),
    ]
    views = {
        row.speaker: row
        for row in render_per_speaker(make_turns_df(spark, rows)).collect()
    }
    assert {speaker: get_loss_span_texts(view) for speaker, view in views.items()} == {
        "a": ["", "tie 1", "tie 2", "unnumbered"],
        "b": [long_text],
        "c": ["stray"],
        "d": ["another"],
    }
    assert (
        "user name=unknown\n<\\|im_end|>\n<\\|im_start|>assistant<|im_end|>"
        in views["a"].text
    )
    assert views["c"].turn_mask == [True]


def test_splits_long_conversations_in_order_without_dropping_turns(spark, any_size):
    ordered_turns = [(1, 50_000 * n, "ab"[n % 2], f"t{n}") for n in range(95)]
    tied_turns = [(2, 7, "a", f"t{n}") for n in range(200)]
    rows = [*ordered_turns, *tied_turns, (3, 9, "a", "t0")]
    result_df = render_per_speaker(make_turns_df(spark, rows), max_turns=10)
    parts = {1: [], 2: [], 3: []}
    for conv_id, _, text in collect_sorted(
        result_df.where("speaker = 'a'"), "conv_id", "part", "text"
    ):
        parts[conv_id].append([int(n) for n in re.findall(r"\nt(\d+)", text)])
    assert parts[1] == [
        list(range(start, min(start + 10, 95))) for start in range(0, 95, 10)
    ]
    assert (
        sorted(sum(parts[2], [])) == list(range(200)) and max(map(len, parts[2])) < 25
    )
    assert parts[3] == [[0]]


def test_empty_input_returns_no_rows(spark):
    assert render_per_speaker(make_turns_df(spark, [])).count() == 0
