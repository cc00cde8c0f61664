"""Uplink alerts with hysteresis: raised at a high threshold and cleared at a lower one.

Per-cell state is stored in a small table next to the stream's checkpoint, and each micro-batch is
processed with joins and window functions. A stateful Python function would send all readings of
the busiest cell through a single task.
"""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from celltide.functions.clock import add_seconds
from celltide.operators.joins import join_dimension
from celltide.operators.layout import cached, create_empty_df
from celltide.operators.ordered import with_lookback_columns, with_running_aggregates
from celltide.schemas import (
    ALERT_TRANSITIONS,
    CELL,
    FLOAT,
    LONG,
    REJECTS,
    STRING,
    COLLECTION_TIMESTAMP,
    TIMESTAMP,
    TOWER_MESSAGES,
    UPLINK,
    columns,
)
from celltide.sources.tower_csv import parse_timestamped_readings
from celltide.streaming.runner import MicroBatch, StreamRunner

ALERT_RAISE_THRESHOLD = 90.0
ALERT_CLEAR_THRESHOLD = 65.0
LATE_REJECT_REASON = "too_late_for_alerts"

# Transitions alternate, so their count gives both a cell's alert status and its number of alerts.
_STATE_SCHEMA = columns(cell_id=STRING, seen_until=TIMESTAMP, transitions=LONG)
_PENDING_SCHEMA = columns(
    **{CELL: STRING, COLLECTION_TIMESTAMP: TIMESTAMP, UPLINK: FLOAT}
)


def start_uplink_alerts(
    runner: StreamRunner,
    messages_df: DataFrame,
    raise_threshold: float = ALERT_RAISE_THRESHOLD,
    clear_threshold: float = ALERT_CLEAR_THRESHOLD,
    lateness_seconds: int = 0,
) -> StreamingQuery:
    """Append a row whenever a cell's alert is raised or cleared.

    A reading is buffered until its cell has one at least ``lateness_seconds`` newer, so arrival
    order doesn't matter within that interval or within a micro-batch. A reading no newer than one
    already processed for its cell is a replay or late data. It leaves the state unchanged and is
    written to the rejects table.
    """
    if clear_threshold >= raise_threshold:
        raise ValueError("an alert must clear below the uplink that raises it")
    query_name = "uplink_alerts"
    transitions_table = runner.warehouse.table(ALERT_TRANSITIONS).create()
    rejects_table = runner.warehouse.table(REJECTS).create()

    def get_state_path(state_name: str, batch_number: int) -> str:
        # Alternate between two directories so a retried micro-batch still finds its initial state.
        return f"{runner.progress_folder(query_name)}/{state_name}/{batch_number % 2}"

    def load_state(state_name: str, schema: StructType, batch: MicroBatch) -> DataFrame:
        spark = batch.rows.sparkSession
        if not batch.number:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            get_state_path(state_name, batch.number)
        )

    def process_batch(batch: MicroBatch) -> None:
        state_df = load_state("cells", _STATE_SCHEMA, batch)
        pending_df = load_state("waiting", _PENDING_SCHEMA, batch)
        input_df = batch.rows.unionByName(pending_df, allowMissingColumns=True)
        is_late = F.coalesce(
            F.col(COLLECTION_TIMESTAMP) <= F.col("seen_until"), F.lit(False)
        )
        with (
            cached(
                join_dimension(
                    input_df, state_df, [CELL], "left", salt_by=COLLECTION_TIMESTAMP
                )
            ) as joined_df,
            cached(
                _aggregate_uplinks(joined_df.filter(~is_late), lateness_seconds)
            ) as uplinks_df,
            cached(
                _detect_transitions(
                    uplinks_df.filter("due"), raise_threshold, clear_threshold
                )
            ) as transitions_df,
        ):
            transitions_table.append(transitions_df, batch.load_id)
            rejects_table.append(
                _to_late_rejects(joined_df.filter(is_late)), batch.load_id
            )
            next_state_df = _update_state(
                state_df, uplinks_df.filter("due"), transitions_df
            )
            next_pending_df = uplinks_df.filter("NOT due").select(
                CELL, COLLECTION_TIMESTAMP, F.col("uplink").alias(UPLINK)
            )
            for state_name, df in (
                ("cells", next_state_df),
                ("waiting", next_pending_df),
            ):
                df.write.mode("overwrite").parquet(
                    get_state_path(state_name, batch.number + 1)
                )

    source_cols = ["message_id", "index", "line"]
    readings_df = parse_timestamped_readings(messages_df, source_cols).select(
        *source_cols, CELL, COLLECTION_TIMESTAMP, UPLINK
    )
    return runner.start(query_name, readings_df.dropna(subset=UPLINK), process_batch)


def _aggregate_uplinks(readings_df: DataFrame, lateness_seconds: int) -> DataFrame:
    """Return the maximum uplink and prior transition count for each cell and timestamp.

    Rows at or before the cell's watermark are flagged as ``due``.
    """
    prior_transitions = F.zeroifnull("transitions").alias("earlier")
    uplinks_df = readings_df.groupBy(CELL, COLLECTION_TIMESTAMP, prior_transitions).agg(
        F.max(UPLINK).alias("uplink")
    )
    watermarks_df = readings_df.groupBy(CELL).agg(
        add_seconds(F.max(COLLECTION_TIMESTAMP), -lateness_seconds).alias("limit")
    )
    joined_df = join_dimension(
        uplinks_df, watermarks_df, [CELL], salt_by=COLLECTION_TIMESTAMP
    )
    return joined_df.withColumn("due", F.col(COLLECTION_TIMESTAMP) <= F.col("limit"))


def _to_late_rejects(readings_df: DataFrame) -> DataFrame:
    return readings_df.select(
        F.lit(TOWER_MESSAGES.name).alias("source_name"),
        "message_id",
        (F.col("index") + 1).alias("line_number"),
        F.lit(LATE_REJECT_REASON).alias("reason"),
        F.col("line").alias("raw_text"),
    )


def _detect_transitions(
    uplinks_df: DataFrame, raise_threshold: float, clear_threshold: float
) -> DataFrame:
    """Return each switch between high and low uplink, ignoring values between the thresholds."""
    is_high = F.col("uplink") >= raise_threshold
    high_or_low_df = uplinks_df.filter(is_high | (F.col("uplink") <= clear_threshold))

    def with_previous_state(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_alerting = F.col("earlier") % 2 == 1
        return df.withColumn(
            "was_high", F.coalesce(F.lag(is_high).over(window), is_alerting)
        )

    changes_df = with_lookback_columns(
        high_or_low_df, CELL, [COLLECTION_TIMESTAMP], with_previous_state, 1
    ).filter(is_high != F.col("was_high"))
    transition_count = F.col("earlier") + F.col("flips")
    return with_running_aggregates(
        changes_df, CELL, [COLLECTION_TIMESTAMP], {"flips": (F.sum, F.lit(1))}
    ).select(
        CELL,
        F.col(COLLECTION_TIMESTAMP).alias("changed_at"),
        F.when(is_high, "alert").otherwise("recovery").alias("transition"),
        "uplink",
        F.ceil(transition_count / 2).alias("alert_number"),
        transition_count.alias("transitions"),
    )


def _update_state(
    state_df: DataFrame, uplinks_df: DataFrame, transitions_df: DataFrame
) -> DataFrame:
    processed_df = uplinks_df.select(
        CELL, F.col(COLLECTION_TIMESTAMP).alias("seen_until")
    )
    return (
        state_df.unionByName(processed_df, allowMissingColumns=True)
        .unionByName(
            transitions_df.select(CELL, "transitions"), allowMissingColumns=True
        )
        .groupBy(CELL)
        .agg(
            F.max("seen_until").alias("seen_until"),
            F.max("transitions").alias("transitions"),
        )
    )
