"""Versioned storage for job outputs.

Overwriting a folder in place leaves nothing readable if the job fails halfway. Spark therefore always writes
to a new folder, and a small numbered JSON commit file, written last, lists the current folders. Commits are
atomic, so readers never see a partial write, and no job deletes files. Each output supports one writer at a
time.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.schemas import to_ddl
from hazardline.session import new_scratch_path
from hazardline.sources import files

log = logging.getLogger(__name__)

WORKSPACE_SETTING = "spark.hazardline.workspace"

# The value that Spark uses in folder names for the null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

APPENDS_TO_GATHER = 50
_COMPACTED_SUFFIX = "-gathered"


class CommitLog:
    """A log of numbered JSON commits in a folder. The latest entry defines the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._newest_seen = 0

    def latest(self) -> dict[str, Any]:
        """Return the latest entry with its ``version``, or ``{}``. Skips the file listing once a version is known."""
        if not self._newest_seen:
            name = files.last_matching_name(self.spark, f"{self.path}/versions/*.json")
            if name is None:
                return {}
            self._newest_seen = int(name.removesuffix(".json"))
        while files.exists(self.spark, self._entry_path(self._newest_seen + 1)):
            self._newest_seen += 1
        return files.read_json(self.spark, self._entry_path(self._newest_seen))

    def published(self) -> dict[str, Any]:
        """Return the latest entry, or raise ``FileNotFoundError`` if the log is empty."""
        entry = self.latest()
        if not entry:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return entry

    def exists(self) -> bool:
        return bool(self.latest())

    def record(self, previous: dict[str, Any], **changes: Any) -> dict[str, Any]:
        """Commit the version after ``previous``. Fails if another writer has already committed it."""
        entry = {**previous, **changes, "version": previous.get("version", 0) + 1}
        files.write_json(self.spark, self._entry_path(entry["version"]), entry)
        log.info("Stored version %d of %s", entry["version"], self.path)
        return entry

    def superseded(self) -> list[str]:
        """List data folders the latest commit no longer references. They can be deleted once all readers finish."""
        entry = self.published()
        referenced = {folder.partition("/")[0] for folder in entry.get("folders", [])}
        all_writes = files.glob_names(self.spark, f"{self.path}/write=*")
        # A folder with a later version may belong to a write that is still in progress.
        finished_writes = [
            name for name in all_writes if _parse_version(name) <= entry["version"]
        ]
        return [
            f"{self.path}/{name}" for name in finished_writes if name not in referenced
        ]

    def _entry_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


class Release(CommitLog):
    """A set of related files that is replaced atomically, such as a report or a model with its encoders."""

    def folder(self) -> str:
        """Return the folder of the current version."""
        return f"{self.path}/{self.published()['folders'][0]}"

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new output folder and commit it only if the block exits without an error."""
        previous = self.latest()
        folder_name = _new_folder_name(previous)
        yield f"{self.path}/{folder_name}"
        self.record(previous, folders=[folder_name])


class Table(CommitLog):
    """A Parquet table, optionally partitioned by a column of dates, integers or simple strings.

    Keyword ``metadata`` is committed atomically with the rows, so a job's progress always stays consistent
    with its data. Read it back with ``latest()``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def read(
        self, partitions: Iterable | None = None, entry: dict[str, Any] | None = None
    ) -> DataFrame:
        """Read the table as of commit ``entry`` (default: latest), optionally pruned to the given partitions."""
        entry = entry or self.published()
        return self._read(
            entry, _filter_partition_folders(entry["folders"], partitions)
        )

    def partitions(self, entry: dict[str, Any]) -> set[str]:
        """Return the values of a commit's non-empty partitions, as they appear in the folder names."""
        return set(map(_parse_partition_value, entry["folders"]))

    def replace(
        self, df: DataFrame, partitions: Iterable | None = None, **metadata: Any
    ) -> "Table":
        """Overwrite the whole table, or the given partitions, with ``df``, even if that leaves them empty.

        Rows that belong to any other partition are appended to that partition.
        """
        previous = self.latest()
        current = previous.get("folders", [])
        replaced = set(_filter_partition_folders(current, partitions))
        written = self._write(df, _new_folder_name(previous))
        retained = [folder for folder in current if folder not in replaced]
        self.record(
            previous, columns=dict(df.dtypes), folders=retained + written, **metadata
        )
        return self

    def append(self, df: DataFrame, **metadata: Any) -> "Table":
        """Append rows. Streams append continuously, so each partition's appends are compacted periodically."""
        self.replace(df, partitions=(), **metadata)
        self._gather_appends()
        return self

    def keep_folders_with(self, condition: str) -> None:
        """Drop writes with no row matching ``condition`` from the table. All other writes are kept in full."""
        entry = self.published()
        df = self.read(
            entry=entry | {"columns": entry["columns"] | {"write": "string"}}
        )
        matching_writes = {
            f"write={name}"
            for (name,) in df.filter(condition).select("write").distinct().collect()
        }
        retained = [
            folder
            for folder in entry["folders"]
            if folder.partition("/")[0] in matching_writes
        ]
        if retained != entry["folders"]:
            self.record(entry, folders=retained)

    def _gather_appends(self) -> None:
        """Compact a partition's appends once they reach the threshold. Each row is compacted at most once."""
        entry = self.latest()
        uncompacted = [
            folder for folder in entry["folders"] if _COMPACTED_SUFFIX not in folder
        ]
        counts = Counter(map(_parse_partition_value, uncompacted))
        to_compact = {
            folder
            for folder in uncompacted
            if counts[_parse_partition_value(folder)] >= APPENDS_TO_GATHER
        }
        if to_compact:
            written = self._write(
                self._read(entry, sorted(to_compact)),
                _new_folder_name(entry) + _COMPACTED_SUFFIX,
            )
            self.record(
                entry,
                folders=[
                    folder for folder in entry["folders"] if folder not in to_compact
                ]
                + written,
            )

    def _read(self, entry: dict[str, Any], folders: list[str]) -> DataFrame:
        columns = entry["columns"]
        if not folders:
            null_columns = [
                F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        ).selectExpr(*columns)

    def _write(self, df: DataFrame, folder_name: str) -> list[str]:
        target = f"{self.path}/{folder_name}"
        if self.partition_by is None:
            df.write.parquet(target)
            return [folder_name]
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        ).parquet(target)
        return [
            f"{folder_name}/{part}"
            for part in files.glob_names(self.spark, f"{target}/{self.partition_by}=*")
        ]


@dataclass(frozen=True)
class Workspace:
    """The output folder of one plant: its tables, reports, models and stream checkpoints."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch folder, for a one-off run."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    @classmethod
    def default(cls, spark: SparkSession) -> "Workspace":
        """Return the workspace set in the session config, falling back to a new scratch workspace."""
        folder = spark.conf.get(WORKSPACE_SETTING, None)
        return cls(spark, folder) if folder else cls.scratch(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    def release(self, name: str) -> Release:
        return Release(self.spark, self.path(name))

    def journal(self, name: str) -> CommitLog:
        return CommitLog(self.spark, self.path(name))


def _new_folder_name(previous: dict[str, Any]) -> str:
    return f"write=v{previous.get('version', 0) + 1}-{uuid.uuid4().hex[:12]}"


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=v").partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``write=<name>/<column>=<value>``; empty for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _filter_partition_folders(
    folders: list[str], partitions: Iterable | None
) -> list[str]:
    if partitions is None:
        return folders
    partition_values = {
        NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]
