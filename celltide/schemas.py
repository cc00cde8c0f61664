"""Schemas and partitioning for every table that the jobs read or write."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
FLOAT = FloatType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()  # All timestamps are stored as UTC, without a time zone.

# Names of the most commonly used measurement columns.
CELL = "cell_id"
NEIGHBOR_CELL_ID = "neighbor_cell_id"
COLLECTION_DATE = "collection_date"
COLLECTION_TIMESTAMP = "collection_timestamp"
LOAD = "dl_prb_utilization_pct"
UPLINK = "ul_prb_utilization_pct"
THROUGHPUT = "dl_throughput_mbps"
DEVICES = "active_ue_count"
AVAILABILITY = "availability_pct"


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend(schema: StructType, **types: DataType) -> StructType:
    """Return ``schema`` with additional nullable columns appended."""
    return StructType([*schema.fields, *columns(**types).fields])


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partition columns. Non-nullable columns are required."""

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    # Whether each append writes to its own partitions, so a stream or job can retry it safely.
    takes_loads: bool = False
    # Timestamp column that scans should be able to use for file skipping.
    timed_by: str | None = None

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def requiring(self, names: Collection[str]) -> "TableSpec":
        """Return a copy of this spec in which only the given columns are non-nullable."""
        fields = [
            StructField(f.name, f.dataType, f.name not in names) for f in self.schema
        ]
        return replace(self, schema=StructType(fields))


# Record schemas

# The ten radio counters of a raw XML record, in the order they are sent.
COUNTERS_SCHEMA = columns(
    dl_prb_utilization_pct=FLOAT,
    ul_prb_utilization_pct=FLOAT,
    dl_throughput_mbps=FLOAT,
    active_ue_count=INT,
    rrc_connected_avg=FLOAT,
    volte_sessions_active=INT,
    handover_success_rate=FLOAT,
    cqi_mean=FLOAT,
    sinr_mean_db=FLOAT,
    availability_pct=FLOAT,
)

# The fields of a tower reading, in the default order for payloads without a header.
READING_SCHEMA = columns(
    cell_id=STRING,
    collection_timestamp=TIMESTAMP,
    technology=STRING,
    dl_prb_utilization_pct=FLOAT,
    ul_prb_utilization_pct=FLOAT,
    dl_throughput_mbps=FLOAT,
    active_ue_count=INT,
    rrc_connected_avg=FLOAT,
    availability_pct=FLOAT,
)

MEASUREMENT_SCHEMA = columns(
    cell_id=STRING,
    enb_id=STRING,
    collection_date=DATE,
    collection_timestamp=TIMESTAMP,
    market=STRING,
    technology=STRING,
    dl_prb_utilization_pct=FLOAT,
    ul_prb_utilization_pct=FLOAT,
    dl_throughput_mbps=FLOAT,
    active_ue_count=INT,
    rrc_connected_avg=FLOAT,
    availability_pct=FLOAT,
    is_outage=BOOLEAN,
    is_saturated=BOOLEAN,
    dq_passed=BOOLEAN,
)

MESSAGE_SCHEMA = columns(message_id=LONG, arrived_at=TIMESTAMP, payload=BINARY)

# Raw input tables

EXPORT_FILES = TableSpec("reference_files", columns(file_path=STRING, file_text=STRING))

COUNTER_FILES = TableSpec(
    "counter_files", columns(file_path=STRING, arrived_at=TIMESTAMP, file_text=STRING)
)

JSON_MESSAGES = TableSpec("pm_messages", MESSAGE_SCHEMA)

TOWER_MESSAGES = TableSpec("tower_messages", MESSAGE_SCHEMA)

EVENT_FEED = TableSpec(
    "event_feed",
    columns(
        event_id=STRING,
        venue_id=STRING,
        event_name=STRING,
        event_category=STRING,
        expected_attendance=LONG,
        event_start_ts=STRING,
        event_end_ts=STRING,
        surge_multiplier_estimate=DOUBLE,
        feed_date=DATE,
    ),
)

CORE_PROBES = TableSpec(
    "core_probes",
    columns(
        node_id=STRING,
        node_type=STRING,
        collection_timestamp=STRING,
        region=STRING,
        active_bearers=LONG,
        s1u_throughput_gbps=DOUBLE,
        pgw_upf_cpu_utilization_pct=DOUBLE,
        pgw_upf_session_count=LONG,
        dl_packet_drop_rate=DOUBLE,
        ul_packet_drop_rate=DOUBLE,
        average_latency_ms=DOUBLE,
        gtp_tunnel_count=LONG,
    ),
)

SCORE_REQUESTS = TableSpec(
    "score_requests", columns(request_id=LONG, cell_id=STRING, requested_at=TIMESTAMP)
)

# Inventory and calendar

TOPOLOGY = TableSpec(
    "topology",
    columns(
        site_id=STRING,
        cell_id=STRING,
        enb_id=STRING,
        market=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        sector_azimuth_degrees=INT,
        antenna_height_m=FLOAT,
        carrier_technology=STRING,
        carrier_band=STRING,
        max_dl_capacity_mbps=FLOAT,
        venue_type=STRING,
        special_venue_id=STRING,
        cluster=STRING,
    ),
)

NEIGHBORS = TableSpec(
    "cell_neighbors", columns(cell_id=STRING, neighbor_cell_id=STRING)
)

CALENDAR = TableSpec(
    "events_calendar",
    columns(
        event_id=STRING,
        venue_id=STRING,
        event_name=STRING,
        event_category=STRING,
        expected_attendance=INT,
        event_start_ts=TIMESTAMP,
        event_end_ts=TIMESTAMP,
        surge_multiplier_estimate=FLOAT,
    ),
)

REJECTED_EVENTS = TableSpec(
    "refused_events",
    extend(CALENDAR.schema, feed_date=DATE, refusal=STRING),
    ("feed_date",),
)

UNREADABLE_FILES = TableSpec("unreadable_files", columns(file_path=STRING))

# Measurements

HISTORY = TableSpec(
    "pm_history",
    extend(MEASUREMENT_SCHEMA, load_ts=TIMESTAMP),
    (COLLECTION_DATE, "market"),
    takes_loads=True,
    timed_by=COLLECTION_TIMESTAMP,
).requiring(["load_ts"])

# Variant of the fact table for deployments that accept only complete measurements.
STRICT_HISTORY = HISTORY.requiring(set(HISTORY.schema.names) - {THROUGHPUT})

LATEST_HISTORY = TableSpec(
    "pm_history_latest", extend(HISTORY.schema, versions=LONG), HISTORY.partition_by
)

QUARANTINE = TableSpec(
    "dq_quarantine",
    columns(
        cell_id=STRING,
        collection_timestamp=TIMESTAMP,
        **{counter.name: counter.dataType for counter in COUNTERS_SCHEMA},
        frequency_band=STRING,
        enb_id=STRING,
        dq_failure_reason=STRING,
    ),
    takes_loads=True,
)

FILE_LEDGER = TableSpec(
    "counter_file_ledger",
    columns(
        file_path=STRING,
        run_number=INT,
        curated_rows=LONG,
        quarantined_rows=LONG,
        unknown_cell_rows=LONG,
    ),
    takes_loads=True,
)

REJECTS = TableSpec(
    "stream_rejects",
    columns(
        source_name=STRING,
        message_id=LONG,
        line_number=INT,
        reason=STRING,
        raw_text=STRING,
    ),
    takes_loads=True,
)

DISTINCT_READINGS = TableSpec(
    "distinct_readings",
    extend(READING_SCHEMA, collection_date=DATE),
    (COLLECTION_DATE,),
)

# Derived tables

FEATURES = TableSpec(
    "feature_store",
    extend(
        HISTORY.schema,
        hour_sin=DOUBLE,
        hour_cos=DOUBLE,
        dow_sin=DOUBLE,
        dow_cos=DOUBLE,
        prb_lag_1=FLOAT,
        prb_lag_4=FLOAT,
        prb_lag_8=FLOAT,
        prb_lag_96=FLOAT,
        prb_lag_672=FLOAT,
        prb_roll_mean_1hr=DOUBLE,
        prb_roll_std_1hr=DOUBLE,
        prb_roll_mean_24hr=DOUBLE,
        prb_roll_std_24hr=DOUBLE,
        neighbor_avg_prb_util_t1=DOUBLE,
        neighbor_max_prb_util_t1=FLOAT,
        hours_to_next_event=DOUBLE,
        confidence_tier=STRING,
    ),
    ("market", COLLECTION_DATE),
)

EVENT_FEATURES = replace(
    FEATURES,
    schema=extend(
        FEATURES.schema,
        active_event_flag=INT,
        active_surge_multiplier=DOUBLE,
        active_attendance=LONG,
    ),
)

# A row's timestamp can fall on the day after its partition date, so two nightly runs may write
# windows for the same day. Partitioning by run_date separates them; it is null for streaming.
KPI_WINDOWS = TableSpec(
    "kpi_windows",
    columns(
        cell_id=STRING,
        market=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        dl_prb_util_mean=FLOAT,
        dl_prb_util_max=FLOAT,
        dl_prb_util_p95=FLOAT,
        active_ue_count_max=INT,
        dl_throughput_mean=FLOAT,
        anomaly_flag=BOOLEAN,
        window_date=DATE,
        run_date=DATE,
    ),
    ("window_date", "market", "run_date"),
    takes_loads=True,
)

LIVE_WINDOWS = TableSpec(
    "live_windows",
    columns(
        cell_id=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        rolling_ul_utilization_pct=DOUBLE,
        rolling_dl_throughput_mbps=DOUBLE,
        rolling_active_ue_count=DOUBLE,
        readings=LONG,
        window_date=DATE,
    ),
    ("window_date",),
    takes_loads=True,
).requiring([CELL, "window_start", "window_end"])

EVENT_LOAD = TableSpec(
    "event_load",
    columns(
        event_id=STRING,
        window_start=TIMESTAMP,
        readings=LONG,
        mean_uplink=DOUBLE,
        peak_uplink=FLOAT,
        peak_devices=INT,
        window_hour=STRING,
    ),
    ("window_hour",),
)

ALERT_TRANSITIONS = TableSpec(
    "alert_transitions",
    columns(
        cell_id=STRING,
        changed_at=TIMESTAMP,
        transition=STRING,
        uplink=FLOAT,
        alert_number=INT,
    ),
    takes_loads=True,
)

MELTDOWN_ALERTS = TableSpec(
    "meltdown_alerts",
    columns(
        cell_id=STRING,
        window_end=TIMESTAMP,
        uplink=DOUBLE,
        velocity=DOUBLE,
        acceleration=DOUBLE,
        active_event_flag=INT,
        active_surge_multiplier=DOUBLE,
        probability=DOUBLE,
        alert=BOOLEAN,
    ),
)

MELTDOWN_SCORES = TableSpec(
    "meltdown_scores",
    extend(MELTDOWN_ALERTS.schema, window_date=DATE),
    ("window_date",),
    takes_loads=True,
)

FORECASTS = TableSpec(
    "load_forecasts",
    columns(
        cell_id=STRING,
        collection_timestamp=TIMESTAMP,
        market=STRING,
        actual=FLOAT,
        prb_lag_1=FLOAT,
        prb_lag_672=FLOAT,
        predicted=DOUBLE,
        collection_date=DATE,
    ),
    (COLLECTION_DATE,),
)

MODEL_METRICS = TableSpec(
    "model_metrics",
    columns(
        model=STRING, trained_at=TIMESTAMP, settings=STRING, metric=STRING, value=DOUBLE
    ),
)


def get_table_spec(name: str) -> TableSpec:
    """Look up a table spec by its warehouse table name."""
    specs = [value for value in globals().values() if isinstance(value, TableSpec)]
    for spec in specs:
        if spec.name == name:
            return spec
    raise ValueError(
        f"no table {name!r}; there are {sorted({spec.name for spec in specs})}"
    )
