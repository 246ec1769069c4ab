"""Daily rollup kept current from a stream of raw events through stored partial state.

Each micro-batch adds partial state per (event_date, event_type, user) for its own rows, as
partition ``batch_id=<n>`` of the state table. There is no watermark: an event arriving weeks
late still counts for its own day, because the merge unions every stored partial. A replayed
batch overwrites its own partition, so restarts and replays never double count; the result is
read by merging the state table (``read_rollup``), never the raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import rollup
from tidewater.plans import storage
from tidewater.streaming.common import run_available, write_batch


def run_rollup_stream(spark: SparkSession, events: DataFrame, state_path: str, checkpoint: str) -> None:
    """Consume the available events of the stream into the partial state table."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(rollup.rollup_state_users(df), state_path, batch_id)

    run_available(events, batch, checkpoint, "rollup_stream", persist=False)


def read_rollup(spark: SparkSession, state_path: str) -> DataFrame:
    """The daily rollup merged from every stored partial."""
    return rollup.merge_state_users(storage.read_or_empty(spark, state_path, rollup.USER_STATE_SCHEMA))
