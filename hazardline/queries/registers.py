"""Queries on permits and machines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics import listings, machines, permits
from hazardline.operators.merges import batch_by_arrival_time, batch_by_id_range
from hazardline.plans.registers import (
    MachineRegister,
    PermitRegister,
    write_permit_history,
)
from hazardline.queries import AS_OF, BACKLOG_BATCHES, LISTING_TIME
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace


def newest_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the permit with the latest expiry for each worker and zone."""
    return permits.get_latest_permits(Sources(spark, folder).read("work_permits"))


def permit_status_asof(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Identify the permits that have expired at ``as_of``, and which of those are still marked valid."""
    return permits.statuses_as_of(Sources(spark, folder).read("work_permits"), as_of)


def permit_point_in_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each ping against all permits in effect at its timestamp."""
    sources = Sources(spark, folder)
    return permits.audit_pings(
        sources.read("worker_location"), sources.read("work_permits")
    )


def permit_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit trail of each permit's status periods and return the stored rows."""
    return write_permit_history(
        Sources(spark, folder).read("permit_updates"), Workspace.default(spark)
    )


def permit_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all pending updates into the permit register in arrival order and return the register."""
    sources = Sources(spark, folder)
    register = PermitRegister(Workspace.default(spark))
    register.start(sources.read("work_permits"))
    for (updates_df,) in batch_by_arrival_time(
        [sources.read("permit_updates")], BACKLOG_BATCHES
    ):
        register.merge(updates_df)
    return register.read()


def machine_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert maintenance log entries in ``log_id`` order and return the current row for each machine."""
    register = MachineRegister(Workspace.default(spark))
    for logs_df in batch_by_id_range(
        Sources(spark, folder).read("maintenance_logs"), "log_id", BACKLOG_BATCHES
    ):
        register.merge(logs_df)
    return register.read()


def register_listing(
    spark: SparkSession,
    folder: str,
    as_of: datetime = LISTING_TIME,
    register: str | None = None,
) -> DataFrame:
    """List the entries of the permit register, the machine register or both, with their status at ``as_of``."""
    workspace = Workspace.default(spark)
    match register:
        case "permit":
            stored_register = PermitRegister(workspace)
            build_register = permit_register_upsert
            list_entries = listings.list_permits
        case "machine":
            stored_register = MachineRegister(workspace)
            build_register = machine_register_upsert
            list_entries = listings.list_machines
        case None:
            return DataFrame.union(
                *(
                    register_listing(spark, folder, as_of, name)
                    for name in ("permit", "machine")
                )
            )
        case _:
            raise ValueError(
                f"Unknown register {register!r}; the registers are permit and machine"
            )
    return list_entries(
        (
            stored_register.read()
            if stored_register.exists()
            else build_register(spark, folder)
        ),
        as_of,
    )


def zone_maintenance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the maintenance log to one maintenance state per zone."""
    return machines.aggregate_zone_maintenance(
        Sources(spark, folder).read("maintenance_logs")
    )


def maintenance_status_asof(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive each maintenance entry's status on the ``as_of`` date from its due date."""
    return machines.statuses_as_of(
        Sources(spark, folder).read("maintenance_logs"), as_of.date()
    )


def maintenance_priority(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank overdue machines by repair priority."""
    sources = Sources(spark, folder)
    return machines.rank_overdue_machines(
        sources.read("maintenance_logs"), sources.read("sensor_data"), as_of.date()
    )


def register_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build human-readable plant codes for permits and machines."""
    sources = Sources(spark, folder)
    machine_codes_df = machines.build_machine_codes(
        sources.read("maintenance_logs"), sources.read("plant_zones")
    )
    return permits.build_permit_codes(sources.read("work_permits")).union(
        machine_codes_df
    )
