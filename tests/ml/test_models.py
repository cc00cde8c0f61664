"""Tests that evaluate the models on held-out data."""

import numpy as np
import pyarrow.compute as pc
import pytest

from celltide import Extract, Warehouse, schemas
from celltide.ml import per_cell
from celltide.queries import models
from celltide.queries.defaults import NOW, SPLIT
from celltide.queries.statements import load_sql_statement
from celltide.schemas import CELL
from tests.support import (
    assert_same_rows,
    at,
    make_history_df,
    make_measurement,
    collect_sorted,
)


def pairwise_auc(scored):
    positives, negatives = (
        scored.probability[scored.label == label].to_numpy() for label in (1, 0)
    )
    return np.mean((np.sign(positives[:, None] - negatives) + 1) / 2)


@pytest.fixture(scope="module")
def data(spark, tables):
    return Extract(spark, tables)


def run_and_capture_warehouse(query, spark, tables):
    """Run a query and return the scratch warehouse holding its model, along with its result."""
    warehouse = Warehouse.scratch(spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "scratch", lambda session: warehouse)
        return warehouse, query(spark, tables)


@pytest.fixture(scope="module")
def trained(spark, tables):
    """Return a warehouse with a saved meltdown model, and the model's train/test dataset."""
    return run_and_capture_warehouse(models.meltdown_classifier_train, spark, tables)


@pytest.fixture
def without_refitting(trained, monkeypatch):
    """Patch the scoring queries to reuse the already trained model."""
    monkeypatch.setattr(models, "_with_meltdown_model", lambda data: trained[0])


def test_meltdown_training_has_expected_class_counts_split_and_auc(trained, duck):
    n_real_rows = (
        duck.sql(load_sql_statement("meltdown_training_frame"))
        .to_arrow_table()
        .num_rows
    )
    dataset = trained[1].toPandas()
    held_out = dataset[dataset.split_name == "test"]
    assert (dataset.label == 1).sum() == 48_000
    assert (dataset.label == 0).sum() == pytest.approx(
        n_real_rows / 100, abs=5 * (n_real_rows / 100) ** 0.5
    )
    assert len(held_out) / len(dataset) == pytest.approx(0.2, abs=0.009)
    assert set(dataset.test_auc.round(9)) == {round(pairwise_auc(held_out), 9)}
    assert dataset.test_auc[0] >= 0.9


def test_stream_and_batch_scoring_agree_and_match_reference_features(
    spark, tables, duck, without_refitting
):
    streamed_df = models.stream_meltdown_scoring(spark, tables)
    latest_df = models.meltdown_score_latest(spark, tables)

    features_sql = load_sql_statement("scoring_features")
    closed_windows_sql = load_sql_statement("tower_stream_rolling_windows")
    filter_clauses = {
        streamed_df: f"SEMI JOIN ({closed_windows_sql}) USING (cell_id, window_end)",
        latest_df: f"""WHERE window_end <= '{NOW}'
                    QUALIFY window_end = max(window_end) OVER (PARTITION BY cell_id)""",
    }
    for scored_df, filter_clause in filter_clauses.items():
        actual = scored_df.toArrow()
        expected = duck.sql(f"FROM ({features_sql}) {filter_clause}").to_arrow_table()
        assert_same_rows(actual.drop(["probability", "alert"]), expected)
        assert pc.is_null(actual["probability"]) == pc.is_null(actual["acceleration"])

    prediction_cols = (CELL, "window_end", "probability", "alert")
    assert set(collect_sorted(latest_df, *prediction_cols)) <= set(
        collect_sorted(streamed_df, *prediction_cols)
    )
    low_risk_df = streamed_df.where(
        "active_event_flag = 0 AND uplink < 50 AND velocity <= 0"
    )
    assert collect_sorted(low_risk_df.select("alert").distinct()) == [(False,)]


def test_requests_are_scored_with_point_in_time_features(
    spark, tables, duck, without_refitting
):
    scored_df = models.meltdown_score_requests(spark, tables)
    expected = duck.sql(f"""SELECT r.*, window_end, uplink, velocity, acceleration,
                   coalesce(active_event_flag, 0) AS active_event_flag,
                   coalesce(active_surge_multiplier, 1) AS active_surge_multiplier
            FROM score_requests AS r ASOF LEFT JOIN ({load_sql_statement("scoring_features")}) AS w
              ON w.cell_id = r.cell_id AND requested_at >= window_end""")
    actual = scored_df.toArrow()
    assert_same_rows(actual.drop(["probability", "alert"]), expected.to_arrow_table())
    assert pc.is_null(actual["probability"]) == pc.is_null(actual["acceleration"])


def test_drill_reports_each_surge_window_once(spark, tables, duck):
    warehouse, report = run_and_capture_warehouse(models.meltdown_drill, spark, tables)
    surges = report.collect()
    closed_windows = duck.sql(load_sql_statement("tower_stream_rolling_windows"))
    assert warehouse.read(schemas.LIVE_WINDOWS).count() == len(closed_windows)
    surge_windows = closed_windows.filter("rolling_ul_utilization_pct >= 90")
    assert sum(row.surge_windows for row in surges) == len(surge_windows)
    assert all(row.drill_windows <= row.event_windows for row in surges)
    assert any(row.drill_windows for row in surges) and any(
        row.alert_windows for row in surges
    )


def test_saturation_classifier_generalizes_to_validation_period(spark, tables, duck):
    warehouse, scored = run_and_capture_warehouse(
        models.saturation_classifier_train, spark, tables
    )
    scored = scored.toArrow()
    expected = duck.sql(f"""WITH loads AS ({load_sql_statement("slot_loads")})
            SELECT now.*, (next.slot_load >= 80)::INT AS label
            FROM loads AS now JOIN loads AS next USING (cell_id)
            WHERE next.slot_start = now.slot_start + INTERVAL 15 MINUTE
              AND now.slot_start >= '{SPLIT.validation_from}'""")
    assert_same_rows(scored.drop("probability"), expected.to_arrow_table())
    auc = pairwise_auc(scored.to_pandas())
    assert auc >= 0.95
    assert collect_sorted(warehouse.read(schemas.MODEL_METRICS), "value") == [
        (pytest.approx(auc),)
    ]


def test_per_cell_forecasts_beat_naive_baseline(spark, tables):
    forecasts = models.per_cell_load_forecast(spark, tables).toPandas()
    assert len(forecasts) > 1000 and np.isfinite(forecasts.predicted).all()
    model_error, naive_error = (
        (forecasts.actual - forecasts[name]).abs()
        for name in ("predicted", "previous_load")
    )
    assert model_error.mean() < naive_error.mean()


def test_cell_forecast_uses_only_its_own_history(spark):
    def run_forecast(*extra_rows):
        varying_rows = (
            make_measurement("A", at(15 * slot), slot * 7 % 23)
            for slot in range(-40, 3)
        )
        constant_rows = (
            make_measurement("flat", at(15 * slot), 50) for slot in range(-40, 1)
        )
        forecast_df = per_cell.forecast_cells(
            make_history_df(spark, *varying_rows, *constant_rows, *extra_rows),
            at(0),
            30,
        )
        return {
            row[:2]: row[2]
            for row in collect_sorted(forecast_df, CELL, "slot_start", "predicted")
        }

    baseline = run_forecast()
    short_history_rows = (
        make_measurement("new", at(15 * slot), 99) for slot in range(-30, 3)
    )
    assert run_forecast(
        *short_history_rows, make_measurement("A", at(35), 100)
    ) == pytest.approx(baseline)
    assert baseline["flat", at(0)] == 50
