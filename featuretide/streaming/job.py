"""Base class and helpers for streaming jobs: startup, recovery and exactly-once table writes."""

import copy
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuretide.functions.windows import WATERMARK_DELAY_S
from featuretide.session import is_local, new_work_folder, session_settings
from featuretide.sources.folders import Folder
from featuretide.sources.tables import Load, Table

TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Windows closed by one micro-batch are emitted by the next, which must run even without new data.
NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# Store window state off-heap in RocksDB unless the session overrides it. Row count tracking is
# disabled because it adds a read before every write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    TRACK_STATE_ROWS_KEY: "false",
}

# Spark disables adaptive query execution (AQE) for stateful streams. Re-enable it inside
# foreachBatch, which runs ordinary batch queries whose joins need it to handle skewed keys.
_MICRO_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunOptions:
    """Runtime options for a streaming job.

    ``checkpoint`` is the checkpoint location and defaults to ``output/checkpoint``. With a trigger
    ``interval`` such as ``"10 seconds"`` the job keeps running; without one, it stops after
    processing the available data. ``delay_s`` is the watermark delay, if the job uses a watermark.
    ``settings`` are Spark SQL settings that apply only to this query.
    """

    checkpoint: str | None = None
    interval: str | None = None
    delay_s: int = WATERMARK_DELAY_S
    settings: Mapping[str, str] = field(default_factory=dict)

    def for_stage(self, stage: str) -> "RunOptions":
        """Return the options for one pipeline stage, which needs its own checkpoint location."""
        return replace(
            self, checkpoint=self.checkpoint and f"{self.checkpoint}/{stage}"
        )


BACKLOG_OPTIONS = RunOptions()


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables under one output folder.

    After a crash, Spark retries the unfinished micro-batch with the same batch ID. Each table
    tracks the batch IDs it has committed, so no rows are lost or duplicated. Without an ``output``,
    the job uses a new folder under the session's shared folder.
    """

    name: str

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        options: RunOptions = BACKLOG_OPTIONS,
    ) -> None:
        self.spark = spark
        self.output = str(output or new_work_folder(spark, self.name))
        self.options = options

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the streaming DataFrame to be written."""

    @abstractmethod
    def deliver(self, batch: DataFrame, load: Load) -> None:
        """Write one micro-batch of :meth:`plan` to the job's tables."""

    def tables(self) -> list[Table]:
        """Return the tables stored as attributes of this job."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    @property
    def checkpoint(self) -> str:
        """The job's checkpoint location."""
        return self.options.checkpoint or f"{self.output}/checkpoint"

    def has_run(self) -> bool:
        """Return whether the checkpoint contains an offset log from a previous run."""
        return "offsets" in Folder(self.spark, self.checkpoint).names()

    def for_backlog(self) -> "StreamJob":
        """Return a copy of the job that stops after processing the available data."""
        job = copy.copy(self)
        job.options = replace(self.options, interval=None)
        return job

    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        self._refuse_lost_checkpoint()
        interval = self.options.interval
        writer = (
            self.plan(*streams)
            .writeStream.foreachBatch(self._deliver_once)
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        settings = {
            **_state_settings(self.spark),
            NO_DATA_BATCHES_KEY: "true",
            **self.options.settings,
        }
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.start()

    @contextmanager
    def running(self, *streams: DataFrame) -> Iterator[StreamingQuery]:
        """Start the job, yield its query and stop it on exit if it is still active."""
        query = self.start(*streams)
        try:
            yield query
        finally:
            query.stop()

    def attend(self) -> None:
        """Run time-based tasks. Called every few seconds during a run, even without new data."""

    def run(self, *streams: DataFrame) -> None:
        """Start the job and block until it terminates."""
        run_concurrently({self: streams})

    def _deliver_once(self, batch: DataFrame, batch_id: int) -> None:
        load = Load(self.name, batch_id)
        if any(table.has(load) for table in self.tables()):
            # Tables skip committed batches, so force evaluation to update the window state.
            batch.write.format("noop").mode("append").save()
        with session_settings(batch.sparkSession, _MICRO_BATCH_SETTINGS):
            self.deliver(batch, load)

    def _refuse_lost_checkpoint(self) -> None:
        """Raise if output exists without a checkpoint: batch IDs would reset and be skipped."""
        has_written = any(
            table.last_load(self.name) is not None for table in self.tables()
        )
        if has_written and not self.has_run():
            raise ValueError(
                f"{self.output} holds the results of an earlier run, but {self.checkpoint} has no "
                "record of it. Name that run's checkpoint, or another output folder."
            )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


def run_concurrently(jobs: Mapping[StreamJob, Sequence[DataFrame]]) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others and raise."""
    with ExitStack() as stack:
        active = {
            job: stack.enter_context(job.running(*streams))
            for job, streams in jobs.items()
        }
        while active := {
            job: query for job, query in active.items() if not query.awaitTermination(1)
        }:
            for job in active:
                job.attend()


def run_in_stages(
    *stages: Callable[[], Mapping[StreamJob, Sequence[DataFrame]]]
) -> None:
    """Run jobs in stages, where each stage streams from tables written by upstream stages.

    The stages process the backlog sequentially. Jobs with a trigger interval then keep running.
    """
    live_jobs = {}
    for stage in stages:
        jobs = stage()
        run_concurrently({job.for_backlog(): streams for job, streams in jobs.items()})
        live_jobs |= {
            job: streams for job, streams in jobs.items() if job.options.interval
        }
    run_concurrently(live_jobs)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch to avoid recomputation, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
