"""Chat training examples: one per participant, with that participant in the assistant role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.frames import (
    store,
    materialize_with_metrics,
    text_or_empty,
    with_offset,
)
from celltide.operators.joins import join_dimension

# ChatML special tokens that delimit each message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_MAX_POSITION = 2**63 - 1
_POSITION_BLOCK_BITS = 16


def render_per_speaker(
    conversations_df: DataFrame, speaker_column: str = "role", max_turns: int = 1000
) -> DataFrame:
    """Render each conversation once per participant, with a loss mask over their turns.

    ``conversations_df`` has ``conv_id``, ``turn``, ``text`` and the speaker column. In each
    participant's example, their turns get the ``assistant`` role and every other participant is a
    named ``user``. ``system`` turns keep their role in every example.

    Returns ``conv_id``, ``part``, ``speaker``, ``text`` in ChatML, ``turn_mask`` (which turns are
    the speaker's), ``loss_spans`` (their message content and end tokens, as ``start`` and exclusive
    ``end`` offsets in zero-based code points) and ``n_loss_chars``.

    A conversation with at most ``max_turns`` rows is a single part 0. Longer ones are split in
    order into parts of about that size, without dropping turns, and each part is rendered for the
    participants who speak in it.

    Null texts are treated as empty, and long texts are not truncated. Special tokens in a text or
    name are escaped with a backslash so that they cannot start a message. Duplicate rows count
    once. Turns with the same number are ordered by speaker and text, and null turn numbers sort
    last. A turn with no speaker is rendered as the user ``unknown`` and gets no example of its own,
    so a conversation with only such turns and system turns produces no rows. A turn with a null
    ``conv_id`` is treated as a separate conversation. Empty input returns no rows.
    """
    turns_df = conversations_df.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_POSITION)).alias("place"),
        F.nullif(F.col(speaker_column).cast("string"), F.lit("")).alias("speaker"),
        _escape_special_tokens(text_or_empty()).alias("text"),
    )
    turn = F.struct("place", "speaker", "text")
    fallback_key = F.when(F.isnull("conv_id"), F.xxhash64(turn)).alias("stray")
    grouped_df = (
        _with_part_number(turns_df, max_turns)
        .groupBy("conv_id", "part", fallback_key)
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )

    participants = F.array_except(
        F.array_compact("turns.speaker"), F.array(F.lit(SYSTEM))
    )
    examples_df = grouped_df.withColumn("speaker", F.explode(participants))
    examples_df = examples_df.withColumn(
        "messages", F.transform("turns", _build_message)
    )
    rendered_df = examples_df.select(
        "conv_id",
        "part",
        "speaker",
        F.array_join(F.transform("messages", _render_message), "").alias("text"),
        F.col("messages.own").alias("turn_mask"),
        _loss_spans(F.col("messages")).alias("loss_spans"),
    )
    loss_char_count = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return rendered_df.withColumn("n_loss_chars", loss_char_count)


def _with_part_number(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part``, shuffling only row counts so that no task gets an entire long conversation."""
    turn_counts_df = turns_df.filter(F.isnotnull("conv_id")).groupBy("conv_id").count()
    oversized_df = turn_counts_df.filter(F.col("count") > max_turns).select("conv_id")
    oversized_df, metrics = materialize_with_metrics(
        oversized_df, "long-dialogues", dialogues=F.count("*")
    )
    if not metrics.dialogues:
        return turns_df.withColumn("part", F.lit(0).cast("long"))

    offsets_df = join_dimension(turns_df, oversized_df, ["conv_id"], salt_by="place")
    offsets_df = offsets_df.groupBy("conv_id", "place").count()
    block = F.shiftright("place", _POSITION_BLOCK_BITS)
    offsets_df = store(
        with_offset(offsets_df, ["conv_id"], block, ["place"], "count"), "turn-offsets"
    )
    # When n turns share a turn number, distribute them by hash across n positions.
    hashed_df = turns_df.withColumn("draw", F.xxhash64("speaker", "text"))
    joined_df = join_dimension(
        hashed_df, offsets_df, ["conv_id", "place"], "left", salt_by="draw"
    )
    position = F.zeroifnull(F.col("offset") + F.pmod("draw", "count"))
    return joined_df.select(
        *turns_df.columns, F.floor(position / max_turns).alias("part")
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def _build_message(turn: Column) -> Column:
    """Build the message struct for a turn, treating the row's ``speaker`` as the assistant."""
    is_assistant = F.equal_null(turn.speaker, F.col("speaker"))
    name = _escape_special_tokens(
        F.regexp_replace(F.coalesce(turn.speaker, F.lit(UNKNOWN)), r"\s", "_")
    )
    role = F.when(is_assistant, "assistant").when(turn.speaker == SYSTEM, SYSTEM)
    role = role.otherwise(F.concat(F.lit("user name="), name))
    return F.struct(
        is_assistant.alias("own"),
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"),
        F.concat(turn.text, F.lit(CLOSE)).alias("body"),
    )


def _render_message(message: Column) -> Column:
    return F.concat(message.head, message.body, F.lit("\n"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.written + F.length(message.head)
        end = start + F.length(message.body)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.own, extended_spans).otherwise(acc.spans)
        return F.struct((end + 1).alias("written"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("written"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)
