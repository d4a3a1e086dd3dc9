"""Rule-based alert history, partitioned by day so it can be backfilled after the rules or data change."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.alerts import ALERT_INPUTS, explain_alerts
from hazardline.analytics.dataset import SafetyDataset
from hazardline.sources.workspace import Table, Workspace

DAYS_PER_BATCH = 16


@dataclass(frozen=True)
class AlertHistory:
    """A table of the distinct dataset rows that the rules rate High or Critical, each with its full explanation.

    Days are formatted as ``yyyy-MM-dd``; None selects readings with a null timestamp.
    """

    dataset: SafetyDataset
    workspace: Workspace

    @property
    def table(self) -> Table:
        return self.workspace.table("alert_history", partition_by="alert_date")

    def backfill(self, days_per_step: int = DAYS_PER_BATCH) -> DataFrame:
        """Rescore all days, or resume an interrupted backfill, and return the stored history."""
        pending_days = self.table.latest().get("pending_days") or self._all_days()
        while True:
            batch_days = pending_days[:days_per_step]
            pending_days = pending_days[days_per_step:]
            self.table.replace(
                self.alerts_of(batch_days), batch_days, pending_days=pending_days
            )
            if not pending_days:
                return self.table.read()

    def redo(self, day: str | None) -> None:
        """Rescore one day and overwrite only its partition."""
        self.table.replace(self.alerts_of([day]), [day])

    def alerts_of(self, days: Sequence[str | None]) -> DataFrame:
        """Compute the alerts for the given days from the raw tables."""
        # Plain range predicates on ts are pushed down to the Parquet reader, which skips other days' row groups.
        day_predicates = [
            (
                f"ts >= TIMESTAMP_NTZ '{day}' AND ts < TIMESTAMP_NTZ '{day}' + INTERVAL 1 DAY"
                if day
                else "ts IS NULL"
            )
            for day in days
        ]
        day_filter = F.expr(" OR ".join(day_predicates) or "false")
        readings = self.dataset.readings.filter(day_filter)
        pings = self.dataset.pings.filter(day_filter)
        alerts = explain_alerts(
            self.dataset.join(readings, pings, ALERT_INPUTS, distinct=True)
        )
        return alerts.selectExpr(
            "reading_id",
            "ping_id",
            "date(ts) AS alert_date",
            "* EXCEPT (reading_id, ping_id)",
        )

    def _all_days(self) -> list[str | None]:
        timestamps = self.dataset.readings.select("ts")
        if self.table.exists():
            timestamps = timestamps.union(self.table.read().select("ts"))
        days = (
            timestamps.selectExpr("date(ts) AS day")
            .distinct()
            .selectExpr("string(day)")
            .collect()
        )
        return sorted((day for (day,) in days), key=lambda day: day or "")
