"""Persist the safety dataset through full rebuilds from the raw tables or incremental batch merges."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazardline.analytics.dataset import (
    COLUMNS,
    TIME_ZONE_ID_KEYS,
    READING_COLUMNS,
    SafetyDataset,
)
from hazardline.operators.joins import join_many_to_one
from hazardline.operators.lookups import materialize
from hazardline.session import (
    get_missing_settings,
    run_concurrently,
    scratch_scope,
    session_settings,
)
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Table, Workspace

_DAY_EXPR = "coalesce(string(date(ts)), 'undated')"
_PENDING_SUFFIX = "-waiting"
_DATE_PARTITION_PATTERN = re.compile(r"([+-]?\d+)-(\d+)-(\d+)")

# Sorting wide rows is a major build cost. Let AQE switch to a shuffled hash join when all partitions are small.
_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclass(frozen=True, eq=False)
class DatasetVersion:
    """A snapshot of the date-partitioned dataset after one build or merge, unaffected by later writes."""

    table: Table
    entry: dict[str, Any]

    def rows(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return self.table.read(partitions, self.entry).select(*COLUMNS)

    def newest_days(self, min_rows: int, condition: str = "true") -> DataFrame:
        """Read the latest whole days until ``min_rows`` rows match ``condition``, falling back to all rows.

        Older partitions are pruned, so the cost of querying the latest rows does not grow with the history.
        """
        date_matches = filter(
            None, map(_DATE_PARTITION_PATTERN.match, self.table.partitions(self.entry))
        )
        day_by_partition = {
            match.string: tuple(map(int, match.groups())) for match in date_matches
        }
        days, num_days = sorted(set(day_by_partition.values())), 1
        while num_days < len(days):
            recent = self.rows(
                partition
                for partition, day in day_by_partition.items()
                if day >= days[-num_days]
            )
            if (
                len(recent.filter(condition).select("ts").limit(min_rows).toArrow())
                == min_rows
            ):
                return recent
            num_days *= 4
        return self.rows()


def dataset_table(workspace: Workspace) -> Table:
    return workspace.table("safety_dataset", partition_by="day")


def build_dataset(sources: Sources, workspace: Workspace) -> DatasetVersion:
    """Rebuild the dataset, overwrite the previous version and return the new snapshot."""
    df = SafetyDataset.of(sources).rows().selectExpr("*", "date(ts) AS day")
    with session_settings(
        sources.spark, get_missing_settings(sources.spark, _HASH_JOIN_SETTINGS)
    ):
        table = dataset_table(workspace).replace(df)
    return DatasetVersion(table, table.latest())


def get_or_build_dataset(sources: Sources, workspace: Workspace) -> DatasetVersion:
    """Return the latest dataset snapshot, building the dataset first if it does not exist."""
    if dataset_table(workspace).exists() or _merged_table(workspace).exists():
        return read_dataset(workspace)
    return build_dataset(sources, workspace)


def read_dataset(workspace: Workspace) -> DatasetVersion:
    """Return the latest dataset snapshot, whether written by a full build or an incremental merge."""
    built_table = dataset_table(workspace)
    merged_table = _merged_table(workspace)
    table = (
        merged_table
        if merged_table.latest().get("after_build")
        == built_table.latest().get("version", 0)
        else built_table
    )
    return DatasetVersion(table, table.published())


def _merged_table(workspace: Workspace) -> Table:
    return workspace.table("current_dataset", partition_by="part")


class IncrementalDataset:
    """The deduplicated dataset built from all readings and pings merged so far.

    Rows matched to a ping are immutable and append-only. Unmatched readings go to a separate pending partition
    for each day, and only those partitions are overwritten. All pings are retained to match late-arriving
    readings; a ping stored twice counts once.

    ``source_dataset`` supplies the registers and the medians, which the first merge persists for later merges.
    """

    def __init__(self, source_dataset: SafetyDataset, workspace: Workspace):
        self.table = _merged_table(workspace)
        self._built = dataset_table(workspace)
        self._pings = workspace.table("current_pings", partition_by="day")
        self._medians = workspace.table("current_medians")
        self._sources = source_dataset

    def start(self) -> None:
        """Backfill the historical readings and pings if nothing has been merged yet."""
        if not self.table.exists():
            self.merge(self._sources.readings, self._sources.pings)

    def merge(self, readings: DataFrame, pings: DataFrame) -> None:
        """Merge a batch idempotently, scanning it once and reading only the affected date partitions."""
        spark = readings.sparkSession
        dataset = self._plant
        # Later merges reuse these lookups, so materialize them outside this merge's scratch scope.
        run_concurrently(spark, lambda: dataset.medians, lambda: dataset.maintenance)
        with scratch_scope(spark):
            (readings, reading_days), new_pings_entry = run_concurrently(
                spark,
                lambda: _stage_readings(readings),
                lambda: self._store_pings(pings),
            )
            affected_days = reading_days | self._pings.partitions(new_pings_entry)
            pending_partitions = [day + _PENDING_SUFFIX for day in affected_days]
            if latest_entry := self.table.latest():
                matched = self.table.read(affected_days)
                pending = self.table.read(pending_partitions)
                # New pings can only join to already matched rows on days that have a matched partition.
                ping_keys = (
                    self._pings.read(
                        self.table.partitions(latest_entry), new_pings_entry
                    )
                    .select(*TIME_ZONE_ID_KEYS)
                    .distinct()
                )
                rematched = materialize(
                    join_many_to_one(
                        matched.select(*READING_COLUMNS),
                        ping_keys,
                        TIME_ZONE_ID_KEYS,
                        "inner",
                    )
                )
                to_reprocess = pending.select(*READING_COLUMNS).unionByName(rematched)
                df = dataset.join(
                    readings.union(to_reprocess),
                    self._pings.read(affected_days),
                    distinct=True,
                )
                df = df.join(matched, ["reading_id", "ping_id"], "left_anti")
            else:
                df = dataset.join(
                    readings, self._pings.read(affected_days), distinct=True
                )
            partition_expr = f"concat({_DAY_EXPR}, IF(ping_id IS NULL, '{_PENDING_SUFFIX}', '')) AS part"
            build_version = self._built.latest().get("version", 0)
            self.table.replace(
                df.selectExpr("*", partition_expr),
                pending_partitions,
                after_build=build_version,
            )

    def read(self) -> DataFrame:
        return self.table.read().select(*COLUMNS)

    def _store_pings(self, pings: DataFrame) -> dict[str, Any]:
        """Append to the pings table and return a journal entry listing only the new folders."""
        existing_folders = set(self._pings.latest().get("folders", []))
        entry = self._pings.append(
            pings.dropna(subset=TIME_ZONE_ID_KEYS).selectExpr("*", "date(ts) AS day")
        ).latest()
        return entry | {
            "folders": [
                folder for folder in entry["folders"] if folder not in existing_folders
            ]
        }

    @cached_property
    def _plant(self) -> SafetyDataset:
        if self._medians.exists():
            return replace(self._sources, known_medians=self._medians.read())
        self._medians.replace(self._sources.medians.hint("rebalance"))
        return self._sources


def _stage_readings(readings: DataFrame) -> tuple[DataFrame, set[str]]:
    """Stage a batch of readings in scratch storage and collect its distinct days in a single pass."""
    observation = Observation()
    staged = materialize(
        readings.select(*READING_COLUMNS).observe(
            observation, F.expr(f"collect_set({_DAY_EXPR}) AS days")
        )
    )
    return staged, set(observation.get["days"])
