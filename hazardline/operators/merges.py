"""Idempotent merges into stored tables that tolerate duplicates, late-arriving rows and replayed batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.functions.clock import from_micros, to_micros
from hazardline.operators.ordering import first_per_key
from hazardline.session import run_concurrently
from hazardline.sources.workspace import Table

# An upsert table is compacted once its pending rows exceed this fraction of its row count.
MAX_PENDING_FRACTION = 0.1


def insert_if_absent(table: Table, batch_df: DataFrame, id_column: str) -> None:
    """Deduplicate a batch and append the rows whose IDs are not in the table. Rows sharing an ID must be identical.

    The table itself is the deduplication state, so duplicates are caught however late they arrive. Only IDs in the
    batch's partitions and ID range are scanned. ``batch_df`` is read twice.
    """
    if not table.exists():
        table.replace(batch_df.distinct())
        return
    partition_columns = [table.partition_by] if table.partition_by else []
    ranges_df = batch_df.groupBy(*partition_columns).agg(
        F.min(id_column).alias("low"), F.max(id_column).alias("high")
    )
    id_ranges = ranges_df.dropna(subset="low").collect()
    if id_ranges:
        existing_df = table.read(
            [row[0] for row in id_ranges] if partition_columns else None
        )
        in_id_range = F.col(id_column).between(
            min(row.low for row in id_ranges), max(row.high for row in id_ranges)
        )
        new_df = batch_df.dropDuplicates([id_column]).join(
            existing_df.filter(in_id_range), id_column, "left_anti"
        )
        table.append(new_df.select(*batch_df.columns))


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A merge-on-read table with one row per key: the first, by ``order``, of all rows ever merged into it.

    Rewriting a large table for every small batch would cost far more than the batch itself. Small batches are
    therefore appended as pending rows, which ``read`` deduplicates, until there are enough to justify compaction.
    """

    table: Table
    key: str
    order: Sequence[Column]

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch. Replaying it does not change the result of ``read``."""
        entry = self.table.latest()
        if not entry:
            self.table.replace(self._winners(batch_df), pending_rows=0)
            return
        existing_df = self.table.read()
        batch_count, existing_count = run_concurrently(
            batch_df.sparkSession, batch_df.count, existing_df.count
        )
        pending_count = entry["pending_rows"] + batch_count
        if pending_count > MAX_PENDING_FRACTION * existing_count:
            self.table.replace(
                self._winners(existing_df.unionByName(batch_df)), pending_rows=0
            )
        elif batch_count:
            self.table.append(self._winners(batch_df), pending_rows=pending_count)

    def read(self) -> DataFrame:
        entry = self.table.latest()
        df = self.table.read(entry=entry)
        return self._winners(df) if entry["pending_rows"] else df

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, [self.key], self.order)


def batch_by_arrival_time(
    tables: Sequence[DataFrame], num_batches: int
) -> Iterator[list[DataFrame]]:
    """Split a backlog into ``num_batches`` equal ``received_at`` ranges, yielding each table's rows per range."""
    arrival_times = reduce(DataFrame.union, (df.select("received_at") for df in tables))
    min_micros, max_micros = arrival_times.agg(
        to_micros("min(received_at)"), to_micros("max(received_at)")
    ).first()
    for start, end in _split_range(min_micros, max_micros, num_batches):
        in_time_range = F.col("received_at").between(
            from_micros(f"{start}L"), from_micros(f"{end}L")
        )
        yield [df.filter(in_time_range) for df in tables]


def batch_by_id_range(
    df: DataFrame, id_column: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog without arrival times into ``num_batches`` equal ranges of its numeric IDs."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    for start, end in _split_range(min_id, max_id, num_batches):
        yield df.filter(F.col(id_column).between(start, end))


def _split_range(
    first: int | None, last: int | None, num_splits: int
) -> list[tuple[int, int]]:
    first, last = first or 0, last or 0
    starts = [
        first + (last + 1 - first) * i // num_splits for i in range(num_splits + 1)
    ]
    return [(start, next_start - 1) for start, next_start in pairwise(starts)]
