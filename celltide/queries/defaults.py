"""Default dates, locations and other parameters for the queries."""

from datetime import date, datetime

from celltide.ml.datasets import TimeSplit

RUN_DATE = date(2025, 11, 2)
STREAMED_DATE = date(2025, 11, 4)
NOW = datetime(2025, 11, 4, 19, 30)
FIRST_SLOT = datetime(2025, 10, 23)
LAST_SLOT = datetime(2025, 11, 3, 23, 45)
SPLIT = TimeSplit(
    validation_from=datetime(2025, 11, 2), test_from=datetime(2025, 11, 3)
)
TOWER_RESTART_TIME = datetime(2025, 11, 4, 19)
COUNTER_RESTART_TIME = datetime(2025, 10, 1, 12)

MARKET = "Alderhaven"
STADIUM_CELL = "CELL000001"
OPERATIONS_ZONE = "America/Los_Angeles"

# Columns that may be null in streamed rows. "no_such_column" is included on purpose to show how
# a misspelled column name is reported.
RELAXED_COLUMNS = (
    "cell_id",
    "enb_id",
    "collection_date",
    "collection_timestamp",
    "no_such_column",
    "market",
    "technology",
    "dl_prb_utilization_pct",
    "ul_prb_utilization_pct",
    "active_ue_count",
    "rrc_connected_avg",
    "availability_pct",
)
