"""Shared infrastructure for streaming jobs: workspace paths, checkpoints and exactly-once sinks."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hazardline.operators.lookups import cached
from hazardline.session import get_missing_settings, session_settings
from hazardline.sources.workspace import Release, Table, Workspace

_POLLS_PER_CHECK = 5
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class LateDataError(RuntimeError):
    """Rows within the arrival tolerance were delivered behind the watermark, after their results were finalized."""


class StreamJob:
    """The streaming queries of one job, with their tables and checkpoints in ``<workspace>/<name>``.

    With a trigger interval ``every``, such as "30 seconds", the job runs until stopped. Otherwise it processes the
    available data and exits. ``partitions`` is the number of state partitions and is fixed on the first run; it
    defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        every: str | None = None,
        partitions: int | None = None,
    ):
        self.workspace = Workspace(workspace.spark, workspace.path(name))
        self.queries: list[StreamingQuery] = []
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._settings = {_PARTITIONS_SETTING: str(partitions)} if partitions else {}
        self._appended: dict[str, StructType] = {}

    def append(self, df: DataFrame, table: str) -> None:
        """Append a stream to a table using Spark's file sink, whose metadata log ensures exactly-once writes."""
        self._appended[table] = df.schema
        self._start(
            df.writeStream.format("parquet").option("path", self.workspace.path(table)),
            table,
        )

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        """Cache each micro-batch and pass it to ``handler``. The last one may be replayed after a restart."""

        def run_batch(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df):
                handler(batch_df)

        self.for_each_numbered_batch(df, run_batch)

    def for_each_numbered_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Pass each micro-batch and its id to ``handler``, which should read it once. Replays keep the same id."""
        self._start(df.writeStream.foreachBatch(handler), "batches")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return self.workspace.table(name, partition_by)

    def pinned(self, release: Release) -> str:
        """Return the release folder pinned on the job's first run, so that restarts use the same version."""
        commit_log = self.workspace.journal("pinned")
        return (commit_log.latest() or commit_log.record({}, folder=release.folder()))[
            "folder"
        ]

    def state_partitions(self) -> int:
        """Return the number of state partitions, which is fixed on the job's first run."""
        commit_log = self.workspace.journal("partitions")
        configured = self._settings.get(
            _PARTITIONS_SETTING
        ) or self.workspace.spark.conf.get(_PARTITIONS_SETTING)
        return (
            commit_log.latest() or commit_log.record({}, partitions=int(configured))
        )["partitions"]

    def snapshot(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return a snapshot written on the job's first run, so that restarts use the same data."""
        table = self.table(f"snapshots/{name}")
        return (table if table.exists() else table.replace(build_df())).read()

    def read(self, table: str) -> DataFrame:
        """Read the current contents of one of the job's output tables."""
        if table in self._appended:
            return self.workspace.spark.read.schema(self._appended[table]).parquet(
                self.workspace.path(table)
            )
        return self.table(table).read()

    def wait(self) -> "StreamJob":
        """Block until all queries terminate. If one fails, the others are stopped and its error is raised.

        Spark silently drops rows behind the watermark. This method raises ``LateDataError`` when that happens;
        the job can then be restarted and continues past the dropped rows.
        """
        try:
            for poll in count(1):
                all_terminated = all(
                    [query.awaitTermination(1) for query in self.queries]
                )
                if all_terminated or poll % _POLLS_PER_CHECK == 0:
                    self._check_for_dropped_rows()
                if all_terminated:
                    break
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _check_for_dropped_rows(self) -> None:
        for progress in (
            progress for query in self.queries for progress in query.recentProgress
        ):
            if dropped := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                raise LateDataError(
                    f"Batch {progress.batchId} of {self.workspace.folder} held at least {dropped} on-time rows that "
                    "the feed's clock had passed. They are in none of the job's tables."
                )

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint = self.workspace.path(f"checkpoints/{name}")
        with session_settings(
            self.workspace.spark,
            get_missing_settings(self.workspace.spark) | self._settings,
        ):
            self.queries.append(
                writer.trigger(**self._trigger).start(checkpointLocation=checkpoint)
            )
