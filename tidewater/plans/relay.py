"""The whole login path: topic messages land in the outbox table, and unsent rows go on to the replica.

Three streams with a checkpoint each. The first lands good messages in the outbox with new ids,
as unsent rows. The second reads the outbox table itself, the loaded rows as well as the landed
ones, publishes what is unsent and then records those ids as sent. The third consumes the published
messages into the replica.

A stop between any two writes repeats work and loses none: a batch that lands again gets the same
ids, and the replica keeps one row per id however often it is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import messages as msg
from tidewater.operators import outbox as ops
from tidewater.plans import outbox, storage
from tidewater.session import new_run_dir
from tidewater.sources import topics
from tidewater.sources.tables import SCHEMAS, read_table, stream_table
from tidewater.streaming import consumers
from tidewater.streaming.common import run_available, write_batch


class LoginRelay:
    """The tables of one login path, all under ``folder``; a new object carries on where the last one stopped."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def load(self, logins: DataFrame) -> None:
        """Fill the outbox with the valid rows of a dump, before anything lands or is sent."""
        outbox.load_outbox(self.spark, logins, self.path("loaded"), self.path("load-rejects"))

    def land(self, messages: DataFrame) -> None:
        """Land what the ingest topic has now in the stream ``messages``; ids follow those of the loaded rows."""
        highest = outbox.read_outbox(self.spark, self.path("loaded")).agg(F.max("id")).first()[0]
        consumers.ingest_logins(self.spark, messages, self.path("landed"), self.path("rejects"), self.path("checkpoints/land"), highest or 0)

    def send(self) -> None:
        """Publish the outbox rows that are unsent, flag them, and bring the replica up to date."""
        storage.make_folder(self.spark, self.path("landed"))
        # A batch that lands again has new files in place of those that the listing may still name.
        read = self.spark.readStream.option("maxFilesPerTrigger", topics.FILES_PER_TRIGGER).option("ignoreMissingFiles", "true")
        loaded = read.schema(SCHEMAS["user_logins"]).parquet(self.path("loaded"))
        landed = read.schema(consumers.INGEST_SCHEMA).parquet(self.path("landed"))
        columns = [*ops.MESSAGE_FIELDS, "sent_to_kafka"]
        run_available(loaded.select(*columns).unionByName(landed.select(*columns)), self._publish, self.path("checkpoints/send"), "relay_logins")
        storage.make_folder(self.spark, self.path("topic"))
        outbox.consume_outbox_topic(self.spark, self.path("topic"), self.path("replica"), self.path("checkpoints/consume"))

    def _publish(self, rows: DataFrame, batch_id: int) -> None:
        unsent = ops.unsent(rows)
        topics.publish(ops.outbox_message(unsent), self.path("topic"), msg.OUTBOX_TOPIC)
        write_batch(unsent.select("id"), self.path("sent"), batch_id)

    def outbox(self) -> DataFrame:
        """The outbox table as it stands: loaded and landed rows, flagged if they were sent."""
        landed = consumers.read_ingested(self.spark, self.path("landed"))
        rows = outbox.read_outbox(self.spark, self.path("loaded")).unionByName(landed, allowMissingColumns=True)
        return ops.mark_sent(rows, storage.read_or_empty(self.spark, self.path("sent"), "id long, batch_id long"))

    def replica(self) -> DataFrame:
        return consumers.read_replica(self.spark, self.path("replica"))


def relay_logins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send old unsent logins and those that the ingest topic brings to the replica; returns the replica."""
    relay = LoginRelay(spark, new_run_dir(spark, "login_relay"))
    relay.load(read_table(spark, data_dir, "user_logins"))
    relay.land(stream_table(spark, data_dir, "topic_messages"))
    relay.send()
    return relay.replica()
