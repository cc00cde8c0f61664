"""End-to-end query tests on the recorded tables, checked against reference SQL in DuckDB."""

import json
import math

import pytest

from celltide.queries import all_queries, dashboards, events, history, models
from celltide.queries.statements import has_sql_statement, load_sql_statement
from tests.support import assert_same_rows, collect_sorted

QUERIES = all_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_statement(name)])
def test_query_matches_reference_sql(spark, tables, duck, name):
    expected = duck.sql(load_sql_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, tables).toArrow(), expected)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, tables, duck
):
    groups = duck.sql(
        """SELECT market, collection_date, list_sort(list(dl_prb_utilization_pct)) FROM pm_history
           WHERE COLUMNS('market|collection_date|dl_prb') IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    loads_by_group = {(market, day): values for market, day, values in groups}
    rows = dashboards.approx_load_percentiles(spark, tables).collect()
    assert len(rows) == len(loads_by_group)
    for market, day, sample_count, *estimates in rows:
        values = loads_by_group[market, day]
        assert sample_count == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * sample_count) for rank in ranks)
                <= 1 + sample_count / 1000
            )


def test_distinct_cell_estimates_are_exact_for_small_groups(spark, tables, duck):
    expected = duck.sql("""SELECT market, collection_date, count(*) AS samples,
                  count(DISTINCT cell_id) AS reporting_cells,
                  count(DISTINCT cell_id) FILTER (is_saturated) AS saturated_cells,
                  count(DISTINCT cell_id) FILTER (is_outage) AS outage_cells
           FROM pm_history WHERE COLUMNS('cell_id|market|collection_date') IS NOT NULL
           GROUP BY market, ROLLUP (collection_date)""").to_arrow_table()
    assert_same_rows(
        dashboards.approx_saturated_cells(spark, tables).toArrow(), expected
    )


def test_compaction_preserves_rows_and_minimizes_file_count(spark, tables, duck):
    expected = duck.sql(
        """SELECT collection_date, market, count(*) AS row_count, count(DISTINCT cell_id) AS cells,
                  sum(active_ue_count)::BIGINT AS device_total, max(load_ts) AS last_load_ts
           FROM pm_history GROUP BY ALL"""
    ).to_arrow_table()
    report = history.compact_history_layout(spark, tables, rows_per_file=1000).toArrow()
    assert_same_rows(report.drop("file_count"), expected)
    partition_sizes = [
        (row["row_count"], row["file_count"]) for row in report.to_pylist()
    ]
    assert all(
        1 <= file_count <= math.ceil(row_count / 1000)
        for row_count, file_count in partition_sizes
    )
    assert any(file_count > 1 for _, file_count in partition_sizes)


def test_published_messages_round_trip_to_typed_feed(spark, tables, duck):
    expected = duck.sql(
        f"""SELECT strftime(feed_date, '%Y/%m/%d') AS archive_folder, * EXCLUDE (feed_date)
            FROM ({load_sql_statement("typed_feed")})"""
    ).to_arrow_table()
    published = events.events_publish_messages(spark, tables).toArrow()
    assert_same_rows(published.drop("message"), expected)
    for row in published.to_pylist():
        assert json.loads(row["message"]).get("event_name") == row["event_name"]


def test_row_count_estimate_is_within_tolerance_and_deterministic(spark, tables, duck):
    [(row_count,)] = duck.sql(
        f"SELECT count(*) FROM ({load_sql_statement('on_air_rows')})"
    ).fetchall()
    estimate = models.sampled_row_estimate(spark, tables).first()
    assert estimate.sample_fraction == 0.001
    assert estimate.estimated_rows == 1000 * estimate.sampled_rows
    assert abs(estimate.sampled_rows - row_count / 1000) <= 5 * math.sqrt(
        row_count / 1000
    )
    assert models.sampled_row_estimate(spark, tables).first() == estimate


def test_stratified_sample_keeps_all_event_rows_and_ten_percent_of_others(
    spark, tables, duck
):
    backfill_sql = load_sql_statement("feature_store_event_backfill")
    strata = duck.sql(
        f"SELECT active_event_flag, count(*) FROM ({backfill_sql}) GROUP BY 1"
    )
    population_counts = dict(strata.fetchall())
    sample_df = models.event_stratified_sample(spark, tables)
    sample_counts = dict(collect_sorted(sample_df.groupBy("active_event_flag").count()))
    assert sample_counts[1] == population_counts[1]
    assert abs(sample_counts[0] - population_counts[0] / 10) <= 1.5 * math.sqrt(
        population_counts[0]
    )
    assert collect_sorted(
        models.event_stratified_sample(spark, tables, seed=7)
    ) != collect_sorted(sample_df)
