"""Audit rows produced continuously from the account change feed read as a stream.

State across batches is the image log: every processed edit's row image, stored per batch. For a
micro-batch of edits (in edit_id order):

1. the touched accounts' prior image is their latest logged image from earlier batches, else
   their row in the starting account table;
2. within the batch, each edit's old image is the previous edit of its account, or the prior
   image for the account's first edit in the batch (``sequence.previous_row``, balanced for
   very active accounts);
3. audit rows and the batch's images are written as partition ``batch_id=<n>`` of their tables,
   so a replayed batch rewrites the same rows and a restart continues after the last commit.

``compact_images`` folds the starting table and the logged images of committed batches into one
latest image per account, recording the highest batch folded in; a stream given that snapshot
reads it plus only newer image partitions instead of the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import audit
from tidewater.operators.sequence import FIRST_SEQ, previous_row
from tidewater.plans import storage
from tidewater.streaming.common import earlier_batches, run_available, write_batch

IMAGE_COLUMNS = ["id", "edit_id", "op", "name", "email", "role", "updated_at", "changed_at", "changed_by"]
AUDIT_SCHEMA = (
    "edit_id long, user_id long, changed_at timestamp, changed_by string, "
    "field_changed string, old_value string, new_value string"
)


def _latest(images: DataFrame) -> DataFrame:
    return images.groupBy("id").agg(F.max_by(F.struct("edit_id", *audit.TRACKED), F.col("edit_id")).alias("_l")).select("id", "_l.*")


def known_images(spark: SparkSession, users: DataFrame, images_path: str, batch_id: int, compacted_path: str | None = None) -> DataFrame:
    """(id, edit_id, tracked fields) rows known before ``batch_id``: base rows and logged images.

    A snapshot into which ``batch_id`` itself is folded is ignored, as a replay must not see its own rows.
    """
    folded = None
    snapshot = storage.read_existing(spark, compacted_path) if compacted_path else None
    if snapshot is not None:
        folded = snapshot.agg(F.max("folded_upto")).first()[0]
        if folded is not None and folded >= batch_id:
            snapshot = folded = None
    if snapshot is not None:
        known = snapshot.select("id", "edit_id", *audit.TRACKED)
    else:
        known = users.select("id", F.lit(FIRST_SEQ).cast("long").alias("edit_id"), *audit.TRACKED)
    images = storage.read_existing(spark, images_path)
    if images is not None:
        logged = earlier_batches(images, batch_id)
        if folded is not None:
            logged = logged.where(F.col("batch_id") > F.lit(int(folded)))
        known = known.unionByName(logged.select("id", "edit_id", *audit.TRACKED))
    return known


def prior_images(
    spark: SparkSession, users: DataFrame, images_path: str, touched: DataFrame, batch_id: int, compacted_path: str | None = None
) -> DataFrame:
    """Latest known image (tracked fields) of each touched account before this batch."""
    known = known_images(spark, users, images_path, batch_id, compacted_path).join(touched, "id", "left_semi")
    return _latest(known)


def compact_images(spark: SparkSession, users: DataFrame, images_path: str, out_path: str, previous_compacted: str | None = None) -> int:
    """Write one latest image per account and return ``folded_upto``, the highest batch folded in.

    The newest logged batch stays out: a stop may have come between its write and its commit, and
    its replay compares with the images before it. Batches run in turn, so all others are committed.
    """
    newest = int(spark.read.parquet(images_path).agg(F.max("batch_id")).first()[0])
    latest = _latest(known_images(spark, users, images_path, newest, previous_compacted))
    storage.write_snapshot(latest.withColumn("folded_upto", F.lit(newest - 1).cast("long")), out_path)
    return newest - 1


def batch_audit_rows(prior: DataFrame, edits: DataFrame) -> DataFrame:
    """Audit rows of the batch's updates, old images from the batch or from ``prior``."""
    seeds = prior.select(
        "id", "edit_id", F.lit(None).cast("string").alias("op"), *audit.TRACKED,
        F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("string").alias("changed_by"),
        F.lit(False).alias("_in_batch"),
    )
    feed = edits.select("id", "edit_id", "op", *audit.TRACKED, "changed_at", "changed_by", F.lit(True).alias("_in_batch"))
    imaged = previous_row(seeds.unionByName(feed), "id", "edit_id", audit.TRACKED, out="old").where(F.col("_in_batch"))
    return audit.audit_rows_from_images(imaged)


def run_audit_stream(
    spark: SparkSession, users: DataFrame, edits: DataFrame, audit_path: str, images_path: str, checkpoint: str,
    compacted_path: str | None = None,
) -> None:
    """Consume the available edits into audit rows, keeping the image log as state."""

    def batch(df: DataFrame, batch_id: int) -> None:
        feed = df.select(*IMAGE_COLUMNS)
        touched = feed.select("id").distinct()
        prior = prior_images(spark, users, images_path, touched, batch_id, compacted_path)
        write_batch(batch_audit_rows(prior, feed), audit_path, batch_id)
        write_batch(feed, images_path, batch_id)

    run_available(edits, batch, checkpoint, "audit_stream")


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """Every audit row the stream has written; none if no edit changed a tracked field."""
    return storage.read_or_empty(spark, audit_path, AUDIT_SCHEMA).select(*audit.AUDIT_COLUMNS)
