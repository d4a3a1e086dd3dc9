"""The safety dataset: sensor readings joined with worker pings, permits and zone maintenance status."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.analytics.machines import aggregate_zone_maintenance
from hazardline.analytics.permits import PERMIT_KEYS, get_latest_permits, with_permit
from hazardline.analytics.readings import (
    HAS_MISSING_MEASURE,
    impute_measures,
    compute_zone_medians,
)
from hazardline.analytics.workers import BADGE_STATUSES, clean_pings
from hazardline.functions.rules import (
    FLAGS,
    INVALID_PERMIT,
    bits,
    findings_bitmask_expr,
    with_score,
)
from hazardline.functions.values import DEFAULTS, fill_defaults
from hazardline.operators.joins import SaltedJoin, join_many_to_one
from hazardline.operators.lookups import (
    materialize_adaptive,
    broadcast_if_small,
    checkpoint_by_join_keys,
    prefilter_by_keys,
)
from hazardline.operators.ordering import first_per_key, top_n_per_key
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently
from hazardline.sources.tables import Sources

SOURCE_TABLES = ("sensor_data", "worker_location", "maintenance_logs", "work_permits")

# Join keys: a ping matches the readings with the same timestamp and zone.
TIME_ZONE_ID_KEYS = ["ts", "zone_id"]

READING_COLUMNS = (
    "reading_id",
    *TIME_ZONE_ID_KEYS,
    *MEASURES,
    "machine_status",
    "risk_label",
)
_WORKER_COLUMNS = ("worker_id", "worker_name", "latitude", "longitude", *BADGE_STATUSES)
_MAINTENANCE_COLUMNS = ("fault_history_count", "maintenance_status")
_PERMIT_COLUMNS = ("allowed_task", "valid_from", "valid_to", "permit_status")

COLUMNS = (
    "reading_id",
    "ping_id",
    *READING_COLUMNS[1:],
    *_WORKER_COLUMNS,
    *_MAINTENANCE_COLUMNS,
    *_PERMIT_COLUMNS,
    *FLAGS,
)

_READING_FINDINGS = f"{findings_bitmask_expr(MEASURES)} AS reading_findings"
_PING_FINDINGS = (
    f"{findings_bitmask_expr([*BADGE_STATUSES, 'permit_status'])} AS ping_findings"
)

# Columns derived after the join. For an unknown worker, the only worker-related finding is the missing permit.
_DERIVED_COLUMNS = {
    **{name: f"int({condition})" for name, condition in FLAGS.items()},
    "findings": f"""reading_findings | coalesce(ping_findings, {bits(INVALID_PERMIT)})
                    | {findings_bitmask_expr(["zone_id", "maintenance_status"])}""",
}


@dataclass(frozen=True, eq=False)
class SafetyDataset:
    """Builds the dataset from the four raw tables, computing only what the requested columns require.

    The result has one row per reading and matching ping. A reading with no ping yields one row with worker
    Unknown. Null keys never match. A flag must be requested together with the status column it is derived from.

    Two columns are available beyond ``COLUMNS``. ``findings`` is a bitmask of everything the rules need, and is
    much cheaper to shuffle than their inputs. ``copies`` is a count that lets one row represent identical rows.

    Missing measures are imputed from ``known_medians`` if provided, otherwise from the medians of ``readings``.
    Set ``few_rows`` to skip hot key detection when the join inputs are known to be small.
    """

    readings: DataFrame
    pings: DataFrame
    maintenance_logs: DataFrame
    permits: DataFrame
    known_medians: DataFrame | None = None
    few_rows: bool = False

    @classmethod
    def of(cls, sources: Sources) -> "SafetyDataset":
        return cls(*map(sources.read, SOURCE_TABLES))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SafetyDataset":
        return cls.of(Sources(spark, data_dir))

    @cached_property
    def medians(self) -> DataFrame:
        return (
            compute_zone_medians(self.readings)
            if self.known_medians is None
            else broadcast_if_small(self.known_medians)
        )

    @cached_property
    def maintenance(self) -> DataFrame:
        return broadcast_if_small(aggregate_zone_maintenance(self.maintenance_logs))

    def rows(
        self, columns: Sequence[str] = COLUMNS, distinct: bool = False
    ) -> DataFrame:
        """Return the full dataset. Duplicate readings and pings fan out in the join unless ``distinct`` is set."""
        return self.join(self.readings, self.pings, columns, distinct)

    def join(
        self,
        readings: DataFrame,
        pings: DataFrame,
        columns: Sequence[str] = COLUMNS,
        distinct: bool = False,
    ) -> DataFrame:
        """Join the given readings and pings, enriching them with plant-wide medians, permits and maintenance data."""
        extra_id_columns = [
            name
            for name in ("reading_id", "ping_id")
            if distinct and name not in columns
        ]
        salted_join, left, right, _ = run_concurrently(
            readings.sparkSession,
            lambda: self._salting(TIME_ZONE_ID_KEYS, readings, pings),
            lambda: self.reading_side(readings, [*columns, *extra_id_columns]),
            lambda: self.ping_side(pings, [*columns, *extra_id_columns]),
            lambda: (
                self.maintenance
                if _needs_any_column(columns, _MAINTENANCE_COLUMNS)
                else None
            ),
        )
        if distinct:
            left, right = (
                salted_join.distinct(df).drop(*extra_id_columns) for df in (left, right)
            )
        if "copies" in columns:
            return self.complete(salted_join.counted_join(left, right), columns)
        return self.complete(
            (
                salted_join.reduced_join(left, right)
                if distinct
                else salted_join.join(left, right)
            ),
            columns,
        )

    def rows_of_last_readings(self, columns: Sequence[str]) -> DataFrame:
        """Return rows for the highest reading id per timestamp and zone. Other reading columns are unavailable."""
        latest_readings = self.readings.groupBy(*TIME_ZONE_ID_KEYS).agg(
            F.max("reading_id").alias("reading_id")
        )
        salted_join = SaltedJoin.sample(TIME_ZONE_ID_KEYS, self.readings, self.pings)
        return self.complete(
            salted_join.reduced_join(
                latest_readings, self.ping_side(self.pings, columns)
            ),
            columns,
        )

    def rows_for_list(
        self,
        readings: DataFrame,
        limit: int,
        columns: Sequence[str] = COLUMNS,
        ping_order: Column | str = "ping_id",
    ) -> DataFrame:
        """Build the candidate rows for a top-``limit`` list from preselected readings.

        The list sorts each reading's rows by ``ping_order``, so only its first ``limit`` pings are needed. Pings and
        permits are prefiltered to avoid a full shuffle. Medians are computed only for zones with missing measures.
        """
        candidates = materialize_adaptive(readings)
        matched_pings = self.pings.join(candidates, TIME_ZONE_ID_KEYS, "left_semi")
        pings = materialize_adaptive(
            top_n_per_key(matched_pings, TIME_ZONE_ID_KEYS, [ping_order], limit)
        )
        filtered_dataset = replace(
            self,
            readings=prefilter_by_keys(
                self.readings, candidates.filter(HAS_MISSING_MEASURE), ["zone_id"]
            ),
            permits=self.permits.join(pings, PERMIT_KEYS, "left_semi"),
            few_rows=True,
        )
        return filtered_dataset.join(candidates, pings, columns)

    def reading_side(self, readings: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Prepare the readings side of the join, imputing missing values. Supports streaming input."""
        if _needs_any_column(columns, MEASURES):
            readings = impute_measures(readings, self.medians)
        return _prune_columns(
            fill_defaults(readings, "machine_status"), columns, _READING_FINDINGS
        )

    def ping_side(self, pings: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Prepare the pings side of the join. For streaming input, hot keys are sampled from historical pings.

        Permits are joined first to avoid skew: after the main join, all readings without a worker share a null key.
        """
        if _needs_any_column(columns, _PERMIT_COLUMNS):
            latest_permits = get_latest_permits(self.permits)
            if pings.isStreaming:
                latest_permits = checkpoint_by_join_keys(latest_permits, PERMIT_KEYS)
            pings = with_permit(
                pings,
                latest_permits,
                self._salting(PERMIT_KEYS, self.pings if pings.isStreaming else pings),
            )
        return _prune_columns(clean_pings(pings), columns, _PING_FINDINGS)

    def complete(self, joined: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Build final dataset rows from the join of ``reading_side`` and ``ping_side``. Supports streaming input."""
        if _needs_any_column(columns, _MAINTENANCE_COLUMNS):
            joined = joined.join(self.maintenance, "zone_id", "left")
        filled = fill_defaults(
            joined, *(name for name in joined.columns if name in DEFAULTS)
        )
        return filled.selectExpr(
            *(
                (
                    f"{_DERIVED_COLUMNS[name]} AS {name}"
                    if name in _DERIVED_COLUMNS
                    else name
                )
                for name in columns
            )
        )

    def rule_labels(self) -> DataFrame:
        """Derive a risk score and level per reading and ping, as training labels where officer labels are missing.

        Uses raw values without imputation, and the lowest-id permit per worker and zone regardless of its dates.
        """
        status_expr = f"IF(permit_id IS NULL, '{DEFAULTS['permit_status']}', permit_status) AS permit_status"
        enriched_pings = (
            join_many_to_one(
                self.pings,
                first_per_key(self.permits, PERMIT_KEYS, ["permit_id"]),
                PERMIT_KEYS,
            )
            .selectExpr("ping_id", *TIME_ZONE_ID_KEYS, *BADGE_STATUSES, status_expr)
            .selectExpr("ping_id", *TIME_ZONE_ID_KEYS, "permit_status", _PING_FINDINGS)
        )
        readings = self.readings.selectExpr(
            "reading_id", *TIME_ZONE_ID_KEYS, _READING_FINDINGS
        )
        joined = SaltedJoin.sample(TIME_ZONE_ID_KEYS, self.readings, self.pings).join(
            readings, enriched_pings, "inner"
        )
        rule_inputs = fill_defaults(
            joined.join(self.maintenance, "zone_id", "left"), "maintenance_status"
        )
        return with_score(
            rule_inputs.selectExpr("*", f"{_DERIVED_COLUMNS['findings']} AS findings")
        ).selectExpr(
            "reading_id",
            "ping_id",
            "maintenance_status",
            "permit_status",
            "risk_score AS derived_score",
            "risk_level AS derived_label",
        )

    def _salting(self, join_keys: list[str], *dfs: DataFrame) -> SaltedJoin:
        return (
            SaltedJoin(join_keys)
            if self.few_rows
            else SaltedJoin.sample(join_keys, *dfs)
        )


def _prune_columns(
    df: DataFrame, columns: Sequence[str], findings_expr: str
) -> DataFrame:
    available_columns = set(df.columns)
    selected_columns = [
        name
        for name in dict.fromkeys([*columns, *TIME_ZONE_ID_KEYS])
        if name in available_columns
    ]
    return (
        df.selectExpr(*selected_columns, findings_expr)
        if "findings" in columns
        else df.selectExpr(*selected_columns)
    )


def _needs_any_column(columns: Sequence[str], column_group: Sequence[str]) -> bool:
    """Return whether any column in ``column_group`` is required. ``findings`` depends on every group."""
    return not {*column_group, "findings"}.isdisjoint(columns)
