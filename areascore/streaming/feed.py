"""The revision feed: a streaming source over a directory of incoming Parquet files."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.streaming import DataStreamWriter

from areascore import schemas
from areascore.distributed.files import SharedPath
from areascore.distributed.scratch import scratch_scope
from areascore.distributed.tasks import default_num_partitions
from areascore.operators.revisions import in_order_of_receipt
from areascore.sources.published import Store

# Without validation, a missing column would be read as nulls and corrupt the stored results.
_REQUIRED_COLUMNS = ("revision_id", "withdrawn", "published_at")

# State grows with the feed, so store it off-heap in RocksDB unless the session overrides these settings.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """The source directory and ingestion settings of the revision stream.

    Attributes:
        folder: The directory that receives the files.
        files_per_batch: The maximum number of files per micro-batch; remaining files go to later batches.
        interval: The trigger interval, such as ``"5 minutes"``. If unset, a job processes the available files
            and returns.
        partitions: The number of state partitions, fixed on a job's first run. Defaults to the shuffle partition count.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None

    @classmethod
    def replaying(cls, revisions_df: DataFrame, folder: str, num_batches: int) -> Feed:
        """Write stored revisions to ``folder`` in arrival order, and return a feed that replays them in batches."""
        for batch_df in in_order_of_receipt(revisions_df, num_batches):
            batch_df.write.mode("append").parquet(folder)
        spark = revisions_df.sparkSession
        num_files = len(SharedPath(spark, folder).names())
        return cls(
            folder,
            files_per_batch=math.ceil(num_files / num_batches),
            partitions=min(num_files, default_num_partitions(spark)),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a stream with the revision schema. A null in a required column fails the query."""
        if not SharedPath(spark, self.folder).exists():
            raise FileNotFoundError(f"There is no feed at {self.folder}")
        reader = self._own_session(spark).readStream.schema(schemas.REVISIONS)
        # By default Spark ignores files more than a week older than the newest, which could drop late arrivals.
        revisions_df = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        ).parquet(self.folder)
        return revisions_df.withColumns(
            {
                name: coalesce(
                    name, raise_error(f"A row in {self.folder} has no {name}")
                )
                for name in _REQUIRED_COLUMNS
            }
        )

    def run(self, writer: DataStreamWriter, store: Store, name: str) -> None:
        """Run a streaming query over this feed until it terminates, checkpointing to the store."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", store.path(f"checkpoints/{name}"))
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_batches(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_fn: Callable[[DataFrame], object],
        store: Store,
        name: str,
    ) -> None:
        """Call ``batch_fn``, which must be idempotent, on each micro-batch of a stream."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                batch_fn(batch_df)

        self.run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            store,
            name,
        )

    def _own_session(self, spark: SparkSession) -> SparkSession:
        """Clone the caller's session so that the stream's settings do not leak into it."""
        settings = {**_STATE_STORE_CONF, **spark.conf.getAll}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        session = spark.newSession()
        for key, value in settings.items() - session.conf.getAll.items():
            # A builder can leave application-level settings in a session. They cannot be set and have no effect there.
            with suppress(AnalysisException):
                session.conf.set(key, value)
        return session
