"""Score live windows with the meltdown model as they close."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltide.ml import meltdown
from celltide.ml.registry import load_model
from celltide.operators.layout import cached
from celltide.plans.windows import LIVE_WATERMARK_DELAY
from celltide.schemas import CALENDAR, MELTDOWN_SCORES, TOPOLOGY
from celltide.sources.tower_csv import parse_timestamped_readings
from celltide.storage.warehouse import TableSource
from celltide.streaming.runner import MicroBatch, StreamRunner


def start_meltdown_scoring(
    runner: StreamRunner,
    messages_df: DataFrame,
    tables: TableSource,
    watermark_delay: str = LIVE_WATERMARK_DELAY,
) -> StreamingQuery:
    """Score each closed window with the saved model and append it with its meltdown probability.

    Uses the same plan as batch scoring. Lagged load values are part of each open window's state,
    so they survive a restart. Topology and calendar are reread from ``tables`` whenever windows
    close, so an event added while the stream is running takes effect immediately.
    """
    model = load_model(runner.warehouse, meltdown.MODEL)
    scores_table = runner.warehouse.table(MELTDOWN_SCORES).create()

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as closed_windows_df:
            if closed_windows_df.count():
                lookup_dfs = tables.read(TOPOLOGY), tables.read(CALENDAR)
                scores_table.append(
                    meltdown.score_windows(closed_windows_df, *lookup_dfs, model),
                    batch.load_id,
                )

    windows_df = meltdown.scoring_windows(
        parse_timestamped_readings(messages_df), watermark_delay
    )
    return runner.start("meltdown_scoring", windows_df, write_batch)
