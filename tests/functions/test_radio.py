import pytest
from pyspark.sql import functions as F

from celltide.functions.radio import controller_id, round_to_nearest_ten, status_flags
from celltide.schemas import AVAILABILITY, LOAD
from tests.support import make_df


@pytest.mark.parametrize(
    ("rule_set", "verdicts"),
    [
        ("schema", [False, False, False, True, None]),
        ("batch", [False, True, True, True, None]),
        ("stream", [False, False, True, True, False]),
    ],
)
def test_status_flags_use_rule_set_thresholds(spark, rule_set, verdicts):
    rows = [(100, 79.9), (95, 80), (94.9, 85.1), (0, 100), (None, None)]
    flagged = make_df(spark, f"{AVAILABILITY} float, {LOAD} float", rows)
    flagged = flagged.withColumns(status_flags(rule_set)).collect()
    assert [row.is_outage for row in flagged] == verdicts
    assert [row.is_saturated for row in flagged] == verdicts


def test_controller_id_is_zero_padded_but_never_truncated(spark):
    expected = {
        "CELL000002": "ENB00000",
        "CELL000003": "ENB00001",
        "cell7-99": "ENB00002",
        "CELL99999999999999999998": "ENB33333333333333333332",
        f"CELL{10**40 + 7}": f"ENB{(10**40 + 7) // 3}",
        f"CELL{'0' * 60}7": "ENB00002",
        "CELL": None,
        None: None,
    }
    cells_df = make_df(spark, "cell string", [(cell,) for cell in expected])
    assert (
        dict(cells_df.select("cell", controller_id(F.col("cell"))).collect())
        == expected
    )


def test_counts_round_half_away_from_zero_without_overflow(spark):
    expected = {4: 0, 5: 10, 25: 30, -25: -30, 30: 30, 2**31 - 1: None, None: None}
    counts_df = make_df(spark, "n int", [(count,) for count in expected])
    assert (
        dict(counts_df.select("n", round_to_nearest_ten(F.col("n"))).collect())
        == expected
    )
