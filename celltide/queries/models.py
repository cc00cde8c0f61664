"""Queries for training data, baselines, model training and scoring."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from celltide.jobs.events import Drill
from celltide.jobs.features import backfill_events, build_feature_store
from celltide.ml import baselines, datasets, forecast, meltdown, per_cell, saturation
from celltide.ml.boosting import SEED
from celltide.ml.datasets import POSITION, TimeSplit
from celltide.ml.registry import load_model
from celltide.operators.sampling import ROW_ID, with_stored_row_id
from celltide.plans.event_effects import with_active_events
from celltide.plans.features import with_load_history
from celltide.plans.history import (
    select_columns_through,
    filter_by_collection_date,
    exclude_outages,
)
from celltide.plans.network import Network
from celltide.queries.defaults import NOW, SPLIT
from celltide.queries.inputs import load_timestamped_readings, copy_to_scratch_warehouse
from celltide.schemas import (
    CALENDAR,
    CELL,
    COLLECTION_DATE,
    EVENT_FEATURES,
    FORECASTS,
    HISTORY,
    LOAD,
    MELTDOWN_ALERTS,
    MELTDOWN_SCORES,
    SCORE_REQUESTS,
    COLLECTION_TIMESTAMP,
    TOPOLOGY,
    TOWER_MESSAGES,
    UPLINK,
)
from celltide.storage.warehouse import TableSource, Warehouse, open_tables
from celltide.streaming.drill import run_drill, build_surge_report
from celltide.streaming.replay import replay_as_stream
from celltide.streaming.runner import StreamRunner, await_all
from celltide.streaming.scoring import start_meltdown_scoring


def peak_uplink_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten cells by peak uplink, to help detect out-of-range telemetry."""
    return datasets.uplink_peaks(
        exclude_outages(open_tables(spark, source).read(HISTORY))
    )


def sampled_row_estimate(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Estimate the feature store's row count from a two-stage sample."""
    history_df = with_stored_row_id(open_tables(spark, source).read(HISTORY))
    return datasets.estimate_size(exclude_outages(history_df), seed)


def event_stratified_sample(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Return a stratified training sample of all event traffic and 10% of normal traffic."""
    tables = open_tables(spark, source)
    history_df = exclude_outages(with_stored_row_id(tables.read(HISTORY)))
    flagged_df = with_active_events(
        history_df, tables.read(TOPOLOGY), tables.read(CALENDAR)
    )
    sampled_df = datasets.keep_event_traffic(flagged_df, seed)
    return sampled_df.select(
        CELL,
        COLLECTION_TIMESTAMP,
        "market",
        LOAD,
        UPLINK,
        "load_ts",
        "active_event_flag",
    )


def warmup_and_time_split(
    spark: SparkSession, source: str, split: TimeSplit = SPLIT
) -> DataFrame:
    """Drop each cell's one-week warm-up and split the rest by time into train, validation and test."""
    history_df = select_columns_through(
        exclude_outages(open_tables(spark, source).read(HISTORY)), LOAD
    )
    numbered_df = with_load_history(history_df, lags=(), rolling={}, position=POSITION)
    split_df = datasets.split_after_warmup(numbered_df, split)
    return split_df.select(CELL, POSITION, COLLECTION_TIMESTAMP, LOAD, "split_name")


def naive_forecast_mape(spark: SparkSession, source: str) -> DataFrame:
    """Compute the MAPE of a naive lagged-load forecast, per market and lag."""
    return baselines.compute_naive_forecast_errors(
        open_tables(spark, source).read(HISTORY)
    )


def saturation_score_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact ROC AUC of lagged load as a predictor of saturation."""
    return baselines.compute_early_warning_auc(open_tables(spark, source).read(HISTORY))


def meltdown_training_frame(spark: SparkSession, source: str) -> DataFrame:
    """Return the recorded normal-traffic examples for training the meltdown classifier."""
    return _build_normal_examples(open_tables(spark, source)).drop(ROW_ID)


def meltdown_classifier_train(
    spark: SparkSession, source: str, seed: int = SEED
) -> DataFrame:
    """Train and save the meltdown classifier, and return its scored training data."""
    normal_examples_df = _build_normal_examples(open_tables(spark, source))
    return meltdown.train(normal_examples_df, Warehouse.scratch(spark), seed)


def meltdown_score_latest(
    spark: SparkSession, source: str, now: datetime = NOW
) -> DataFrame:
    """Train and save a model, score each cell's latest live window, and return the alert table."""
    tables = open_tables(spark, source)
    warehouse = _with_meltdown_model(tables)
    topology_df = tables.read(TOPOLOGY)
    calendar_df = tables.read(CALENDAR)
    meltdown.score_latest(
        load_timestamped_readings(tables), topology_df, calendar_df, warehouse, now
    )
    return warehouse.read(MELTDOWN_ALERTS)


def meltdown_score_requests(spark: SparkSession, source: str) -> DataFrame:
    """Train and save a model, then score each operator request as of its request time."""
    tables = open_tables(spark, source)
    model = load_model(_with_meltdown_model(tables), meltdown.MODEL)
    requests_df, topology_df, calendar_df = map(
        tables.read, (SCORE_REQUESTS, TOPOLOGY, CALENDAR)
    )
    return meltdown.answer_requests(
        requests_df, load_timestamped_readings(tables), topology_df, calendar_df, model
    )


def stream_meltdown_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Train and save a model, then score every live window with the streaming query."""
    tables = open_tables(spark, source)
    runner = StreamRunner(_with_meltdown_model(tables), drain=True)
    await_all(
        start_meltdown_scoring(runner, replay_as_stream(tables, TOWER_MESSAGES), tables)
    )
    return runner.warehouse.read(MELTDOWN_SCORES).drop("window_date")


def meltdown_drill(
    spark: SparkSession, source: str, now: datetime = NOW, drill: Drill = Drill()
) -> DataFrame:
    """Run a readiness drill and report whether an alert fired and cleared for each uplink surge."""
    tables = open_tables(spark, source)
    runner = StreamRunner(
        copy_to_scratch_warehouse(tables, TOPOLOGY, CALENDAR), drain=True
    )
    run_drill(
        runner,
        _build_normal_examples(tables),
        replay_as_stream(tables, TOWER_MESSAGES),
        drill,
        now,
    )
    return build_surge_report(
        *map(runner.warehouse.read, (MELTDOWN_SCORES, TOPOLOGY)), drill, now
    )


def saturation_classifier_train(
    spark: SparkSession, source: str, held_out_from: datetime = SPLIT.validation_from
) -> DataFrame:
    """Train a classifier and return holdout saturation probabilities per cell, 15 minutes ahead."""
    tables = open_tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    return saturation.train(
        tables.read(HISTORY), Network.read(tables), warehouse, held_out_from
    )


def load_forecast_tuned(
    spark: SparkSession, source: str, split: TimeSplit = SPLIT
) -> DataFrame:
    """Tune the load model over ten hyperparameter sets and return the best model's test forecasts."""
    tables = open_tables(spark, source)
    examples_df = forecast.examples(tables.read(HISTORY), Network.read(tables), split)
    return forecast.train(examples_df, Warehouse.scratch(spark))


def nightly_forecast_scoring(
    spark: SparkSession,
    source: str,
    day: date = SPLIT.test_from.date(),
    split: TimeSplit = SPLIT,
) -> DataFrame:
    """Return one day's stored forecasts with their error per market.

    The feature store is built and the model is trained and saved before scoring.
    """
    tables = open_tables(spark, source)
    warehouse = Warehouse.scratch(spark)
    network = Network.read(tables)
    build_feature_store(tables.read(HISTORY), network, warehouse)
    backfill_events(network.topology, network.calendar, warehouse)
    features_df = warehouse.read(EVENT_FEATURES)
    forecast.train(forecast.stored_examples(features_df, split), warehouse)
    forecast.score_day(
        features_df, load_model(warehouse, forecast.MODEL), warehouse, day
    )
    return forecast.with_market_errors(
        filter_by_collection_date(warehouse.read(FORECASTS), day).drop(COLLECTION_DATE)
    )


def per_cell_load_forecast(
    spark: SparkSession, source: str, forecast_from: datetime = SPLIT.test_from
) -> DataFrame:
    """Forecast load 15 minutes ahead using a separate model for each cell."""
    return per_cell.forecast_cells(
        open_tables(spark, source).read(HISTORY), forecast_from
    )


def _build_normal_examples(tables: TableSource) -> DataFrame:
    input_dfs = map(tables.read, (HISTORY, TOPOLOGY, CALENDAR))
    return meltdown.normal_examples(meltdown.needed_features(*input_dfs))


def _with_meltdown_model(tables: TableSource) -> Warehouse:
    warehouse = Warehouse.scratch(tables.spark)
    meltdown.train(_build_normal_examples(tables), warehouse)
    return warehouse
