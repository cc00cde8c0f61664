"""CLI commands for the batch jobs. Each reads from and writes to the given warehouse."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from celltide import schemas
from celltide.cli.endpoints import create_event_sink
from celltide.jobs import curation, events, exports, features, kpis, loads, maintenance
from celltide.jobs.events import Drill
from celltide.jobs.nightly import RETRY_DELAY_SECONDS, run_nightly_pipeline
from celltide.jobs.rebuild import rebuild_from_files
from celltide.ml import forecast, meltdown, saturation
from celltide.ml.boosting import SEED
from celltide.ml.datasets import TimeSplit
from celltide.ml.registry import load_model
from celltide.operators.sampling import with_stored_row_id
from celltide.plans.history import filter_by_collection_date
from celltide.plans.neighbors import NEIGHBORS_PER_CELL, find_nearest_cells
from celltide.plans.network import Network
from celltide.plans.windows import KPI_WINDOW
from celltide.schemas import CALENDAR, HISTORY, TOPOLOGY, TableSpec
from celltide.sinks.counter_xml import export_counter_files
from celltide.sources.counter_xml import read_counter_folder
from celltide.sources.files import read_text_files
from celltide.storage.warehouse import Extract, Warehouse

# Loading


def load_topology(warehouse: Warehouse, folder: str) -> None:
    """Replace the cell inventory with the CSV exports in a folder."""
    loads.load_csv_folder(folder, warehouse, TOPOLOGY)


def load_neighbors(warehouse: Warehouse, folder: str) -> None:
    """Replace the neighbor lists with the CSV exports in a folder."""
    loads.load_csv_folder(folder, warehouse, schemas.NEIGHBORS)


def load_events(warehouse: Warehouse, folder: str) -> None:
    """Replace the event calendar with the JSON exports in a folder."""
    loads.load_calendar(read_text_files(warehouse.spark, folder, "*.json"), warehouse)


def import_table(warehouse: Warehouse, table: TableSpec, folder: str) -> None:
    """Replace a table with the Parquet extract <folder>/<table>.parquet."""
    warehouse.table(table).replace(Extract(warehouse.spark, folder).read(table))


def derive_neighbors(
    warehouse: Warehouse, count: int = NEIGHBORS_PER_CELL, export_to: str | None = None
) -> None:
    """Replace the neighbor lists with each cell's nearest cells.

    With --export-to, write them to a new <folder>/neighbors for load-neighbors instead.
    """
    topology = warehouse.read(TOPOLOGY)
    if export_to:
        loads.derive_neighbor_lists(topology, export_to, count)
    else:
        warehouse.table(schemas.NEIGHBORS).replace(find_nearest_cells(topology, count))


def curate(warehouse: Warehouse, folder: str, load_id: str | None = None) -> None:
    """Append the XML counter files under a folder to the fact and quarantine tables.

    With --load-id, the command is idempotent.
    """
    files = read_counter_folder(warehouse.spark, folder)
    curation.curate_files(files, warehouse.read(TOPOLOGY), warehouse, load_id)


def rebuild(warehouse: Warehouse, folder: str) -> None:
    """Truncate the fact table, quarantine table and feature store, and reload them from XML."""
    files = read_counter_folder(warehouse.spark, folder)
    rebuild_from_files(files, Network.read(warehouse), warehouse)


# Features, KPIs and events


def build_features(warehouse: Warehouse) -> None:
    """Rebuild the feature store from the whole fact table."""
    features.build_feature_store(
        warehouse.read(HISTORY), Network.read(warehouse), warehouse
    )


def backfill_events(warehouse: Warehouse) -> None:
    """Add or refresh the active-event columns of the feature store."""
    features.backfill_events(
        warehouse.read(TOPOLOGY), warehouse.read(CALENDAR), warehouse
    )


def add_feature_day(warehouse: Warehouse, day: date) -> None:
    """Add one day to the feature store."""
    features.add_feature_day(
        warehouse.read(HISTORY), Network.read(warehouse), warehouse, day
    )


def add_kpi_day(
    warehouse: Warehouse,
    day: date,
    window_seconds: int = KPI_WINDOW,
    anomaly_above: float | None = None,
) -> None:
    """Add one day's windows to the KPI table, optionally flagging those with a high load."""
    kpis.add_kpi_day(
        warehouse.read(HISTORY), warehouse, day, window_seconds, anomaly_above
    )


def ingest_events(
    warehouse: Warehouse, day: date, publish_to: str | None = None
) -> None:
    """Archive and publish one day's batch of the event feed, and merge it into the calendar."""
    feed = warehouse.read(schemas.EVENT_FEED)
    events.ingest_event_day(
        feed, warehouse, day, create_event_sink(warehouse, publish_to)
    )


def nightly(
    warehouse: Warehouse,
    day: date,
    publish_to: str | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run ingest-events, and then add-feature-day and add-kpi-day, for one day."""
    run_nightly_pipeline(
        warehouse,
        warehouse,
        day,
        create_event_sink(warehouse, publish_to),
        retry_delay_seconds,
    )


# Models


def train_meltdown(warehouse: Warehouse, seed: int = SEED) -> None:
    """Fit and save the meltdown classifier on the feature store, after backfill-events."""
    features_df = with_stored_row_id(warehouse.read(schemas.EVENT_FEATURES))
    meltdown.train(meltdown.normal_examples(features_df), warehouse, seed)


def score_meltdown(
    warehouse: Warehouse, now: datetime | None = None, days_back: int | None = None
) -> None:
    """Replace the alert table with a prediction for each cell's latest window, regardless of age.

    With --days-back, only that many prior days are read, and cells with no data in that range
    are excluded.
    """
    now = now or _current_utc_time()
    history = warehouse.read(HISTORY)
    if days_back is not None:
        history = filter_by_collection_date(history, now.date(), days_back)
    topology = warehouse.read(TOPOLOGY)
    calendar = warehouse.read(CALENDAR)
    meltdown.score_latest(history, topology, calendar, warehouse, now)


def train_saturation(warehouse: Warehouse, held_out_from: datetime) -> None:
    """Fit and save the classifier for saturation in the next quarter hour."""
    saturation.train(
        warehouse.read(HISTORY), Network.read(warehouse), warehouse, held_out_from
    )


def train_forecast(
    warehouse: Warehouse, validation_from: datetime, test_from: datetime
) -> None:
    """Tune, fit and save the load forecaster on the feature store, after backfill-events."""
    features_df = warehouse.read(schemas.EVENT_FEATURES)
    split = TimeSplit(validation_from, test_from)
    forecast.train(forecast.stored_examples(features_df, split), warehouse)


def score_forecast(warehouse: Warehouse, day: date) -> None:
    """Add the saved forecaster's predictions for one day of the feature store to load_forecasts."""
    model = load_model(warehouse, forecast.MODEL)
    forecast.score_day(warehouse.read(schemas.EVENT_FEATURES), model, warehouse, day)


# Maintenance and drills


def describe(warehouse: Warehouse, table: TableSpec) -> None:
    """Print a table's columns, types and constraints."""
    stored_table = warehouse.table(table)
    stored_table.describe().show(len(stored_table.spec.schema), truncate=False)


def relax(warehouse: Warehouse, table: TableSpec, columns: Sequence[str]) -> None:
    """Make the given columns of a table nullable. Unknown columns are reported and skipped."""
    warehouse.table(table).create().relax(columns)
    describe(warehouse, table)


def compact(
    warehouse: Warehouse,
    table: TableSpec | None = None,
    day: date | None = None,
    rows_per_file: int = maintenance.ROWS_PER_FILE,
) -> None:
    """Compact a table (by default the fact table), or one day of it, into fewer, larger files."""
    maintenance.compact_in_place(warehouse, table or HISTORY, day, rows_per_file)


def list_superseded(warehouse: Warehouse, table: TableSpec) -> None:
    """Print the folders of a table that are no longer in use and may be removed."""
    for folder in warehouse.table(table).superseded_folders():
        print(folder)


def keep_latest(warehouse: Warehouse) -> None:
    """Write the latest record for each cell and timestamp to pm_history_latest."""
    maintenance.deduplicate_history(warehouse.read(HISTORY), warehouse)


def merge_corrections(warehouse: Warehouse) -> None:
    """Upsert the JSON messages recorded in pm_messages into the fact table."""
    maintenance.merge_corrections(warehouse.read(schemas.JSON_MESSAGES), warehouse)


def refill_live_windows(warehouse: Warehouse) -> None:
    """Recompute the live table from the fact table."""
    maintenance.rebuild_live_windows(warehouse.read(HISTORY), warehouse)


def inject_event(
    warehouse: Warehouse,
    venue_id: str,
    event_id: str = Drill.event_id,
    event_name: str = Drill.event_name,
    category: str = Drill.event_category,
    attendance: int = Drill.expected_attendance,
    surge: float = Drill.surge_multiplier_estimate,
    hours_running: float = 1.0,
    hours_left: float = 3.0,
    now: datetime | None = None,
) -> None:
    """Add a currently active drill event to the calendar."""
    durations = timedelta(hours=hours_running), timedelta(hours=hours_left)
    drill = Drill(
        event_id, venue_id, event_name, category, attendance, surge, *durations
    )
    events.insert_test_event(warehouse, drill, now or _current_utc_time())


def inject_spike(
    warehouse: Warehouse, cell_id: str, now: datetime | None = None
) -> None:
    """Replace all live windows of a cell with a single window containing an uplink spike."""
    maintenance.override_live_cell(warehouse, cell_id, now or _current_utc_time())


# Exports


def export_counters(warehouse: Warehouse, folder: str) -> None:
    """Write the fact table as one gzip XML exchange file per cell and month."""
    export_counter_files(warehouse.read(HISTORY), folder)


def export_probes(warehouse: Warehouse, folder: str, incremental: bool = False) -> None:
    """Write the core-network probes as gzip CSV, partitioned by month."""
    exports.export_probes(warehouse.read(schemas.CORE_PROBES), folder, incremental)


def _current_utc_time() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


COMMANDS = (
    load_topology,
    load_neighbors,
    load_events,
    import_table,
    derive_neighbors,
    curate,
    rebuild,
    build_features,
    backfill_events,
    add_feature_day,
    add_kpi_day,
    ingest_events,
    nightly,
    train_meltdown,
    score_meltdown,
    train_saturation,
    train_forecast,
    score_forecast,
    describe,
    relax,
    compact,
    list_superseded,
    keep_latest,
    merge_corrections,
    refill_live_windows,
    inject_event,
    inject_spike,
    export_counters,
    export_probes,
)
