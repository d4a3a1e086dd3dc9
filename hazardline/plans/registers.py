"""Current-state permit and machine tables, upserted from their change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.machines import latest_entry_order
from hazardline.analytics.permits import VALID_UPDATE_CONDITION, build_status_history
from hazardline.operators.merges import UpsertTable, insert_if_absent
from hazardline.schemas import TABLE_SCHEMAS
from hazardline.session import run_concurrently
from hazardline.sources.workspace import Workspace


class PermitRegister:
    """The current state of each permit: its latest change by event time, regardless of arrival order.

    Revoked permits are kept as tombstones so that a late-arriving older change cannot restore them.
    """

    def __init__(self, workspace: Workspace):
        latest_first = [F.desc_nulls_last("changed_at"), F.desc("update_id")]
        self._register = UpsertTable(
            workspace.table("permit_register"), "permit_id", latest_first
        )
        self.quarantine = workspace.table("permit_updates_quarantine")

    def start(self, permits: DataFrame) -> None:
        """Load the initial permit snapshot if the register does not exist yet."""
        if not self.exists():
            cdc_defaults = (
                "false AS revoked",
                "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
                "bigint(NULL) AS update_id",
            )
            self._register.merge(
                permits.selectExpr(*TABLE_SCHEMAS["work_permits"], *cdc_defaults)
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates, quarantining those with no permit ID or an unknown change type."""
        changes = updates.filter(VALID_UPDATE_CONDITION).selectExpr(
            *TABLE_SCHEMAS["work_permits"],
            "change_type = 'revoke' AS revoked",
            "changed_at",
            "update_id",
        )
        run_concurrently(
            updates.sparkSession,
            lambda: self._register.merge(changes),
            lambda: insert_if_absent(
                self.quarantine,
                updates.filter(f"NOT ({VALID_UPDATE_CONDITION})"),
                "update_id",
            ),
        )

    def exists(self) -> bool:
        return self._register.table.exists()

    def read(self) -> DataFrame:
        permits = self._register.read().filter("NOT revoked")
        return permits.selectExpr(
            *TABLE_SCHEMAS["work_permits"], "update_id AS last_update_id"
        )


class MachineRegister:
    """The latest maintenance log entry for each machine."""

    def __init__(self, workspace: Workspace):
        self._register = UpsertTable(
            workspace.table("machine_register"), "machine_id", latest_entry_order()
        )
        self.quarantine = workspace.table("maintenance_logs_quarantine")

    def merge(self, entries: DataFrame) -> None:
        """Upsert a batch of log entries, quarantining those with no machine ID."""
        run_concurrently(
            entries.sparkSession,
            lambda: self._register.merge(entries.filter("machine_id IS NOT NULL")),
            lambda: insert_if_absent(
                self.quarantine, entries.filter("machine_id IS NULL"), "log_id"
            ),
        )

    def exists(self) -> bool:
        return self._register.table.exists()

    def read(self) -> DataFrame:
        return self._register.read().selectExpr("machine_id", "* EXCEPT (machine_id)")


def write_permit_history(updates: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the audit trail of permit status periods and return the persisted table."""
    return (
        workspace.table("permit_status_history")
        .replace(build_status_history(updates))
        .read()
    )
