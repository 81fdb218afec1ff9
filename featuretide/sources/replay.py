"""Replay a stored log into a running stream in order of arrival date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuretide.functions.times import to_utc_date
from featuretide.sources.folders import Folder
from featuretide.sources.ledger import OffsetLedger, split_loads
from featuretide.sources.logs import Log, LogFiles


class DailyReplay:
    """Replays a log as a stream with one micro-batch per UTC arrival date, oldest first.

    New rows are staged under ``path`` in one directory per day, with the columns of ``log``. Each
    directory is then renamed into the stream's input directory, so a batch can contain any number
    of files and is read in parallel. An interrupted replay resumes with the remaining staged days.
    """

    def __init__(self, spark: SparkSession, path: str, log: Log) -> None:
        self._spark = spark
        self._log = log
        self._folder = Folder(spark, path)
        self._waiting = Folder(spark, self._folder.path_of("waiting"))
        self._ledger = OffsetLedger(spark, self._folder.path_of("ledger"))
        self.stream = log.follow(
            spark, LogFiles(paths={log.name: self._folder.path_of("inbox/*")})
        )

    def prepare(self, df: DataFrame) -> None:
        """Stage new rows as daily batches, queued after the batches of earlier runs.

        An empty batch follows the last day, so that windows closed by that day are emitted even
        if no-data micro-batches are disabled.
        """
        last_staged = max(map(int, self._runs()), default=None)
        _, loads = split_loads(self._ledger.admit(df), last_staged)

        def write_daily_batches(path: str) -> None:
            day = to_utc_date("arrived_at").alias("day")
            new_df = self._ledger.rows_of(df, loads).select(*self._log.columns, day)
            new_df.write.parquet(path, partitionBy="day")
            new_df.drop("day").limit(0).write.parquet(f"{path}/day=end")

        if loads:
            self._waiting.create(str(loads[-1].number), write_daily_batches, None)

    def feed(self, query: StreamingQuery, max_batches: int | None = None) -> None:
        """Feed the staged batches to a running query, up to ``max_batches``, then stop it."""
        batches = [
            (run, name)
            for run in self._runs()
            for name in Folder(self._spark, self._waiting.path_of(run)).names()
            if name.startswith("day=")
        ]
        try:
            query.processAllAvailable()
            for run, day in batches[:max_batches]:
                self._folder.rename(f"waiting/{run}/{day}", f"inbox/{day}-{run}")
                # The first call may return based on a file listing that began before the rename.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    def _runs(self) -> list[str]:
        """List the staging directories in run order. Each is named after its last load number."""
        return sorted(filter(str.isdigit, self._waiting.names()), key=int)
