"""Registry for starting streaming jobs by name, with the feeds, reference tables and models each one needs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazardline.analytics.dataset import SafetyDataset
from hazardline.plans.anomalies import LIVE_DETECTOR, train_live_detector
from hazardline.plans.reports import RISK_MODEL
from hazardline.sources import files
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Release, Workspace
from hazardline.streaming import alerts, readings, workers
from hazardline.streaming.feeds import FILES_PER_BATCH, close_feed, read_feed
from hazardline.streaming.jobs import StreamJob

# The feeds whose watermarks determine when stateful jobs emit results.
WATERMARKED_FEEDS = ("sensor_data", "worker_location")


@dataclass(frozen=True)
class LivePlant:
    """A plant's historical and reference data (``sources``), its feeds (``<feeds>/<table>``) and its workspace."""

    sources: Sources
    feeds: str
    workspace: Workspace
    files_per_batch: int = FILES_PER_BATCH
    partitions: int | None = None

    def start(self, name: str, every: str | None = None) -> StreamJob:
        """Start one of the ``LIVE_JOBS``, or resume it from its checkpoint."""
        return LIVE_JOBS[name](
            self, StreamJob(self.workspace, f"streams/{name}", every, self.partitions)
        )

    def finish(self, name: str) -> StreamJob:
        """Permanently close the reading and ping feeds, then run a job until all pending results are flushed."""
        for table in WATERMARKED_FEEDS:
            if files.exists(self.sources.spark, f"{self.feeds}/{table}"):
                close_feed(self.sources.spark, f"{self.feeds}/{table}", table)
        return self.start(name).wait()

    def feed(self, table: str) -> DataFrame:
        return read_feed(
            self.sources.spark, f"{self.feeds}/{table}", table, self.files_per_batch
        )

    def from_history(
        self, name: str, build_release: Callable[[DataFrame, Workspace], Release]
    ) -> Release:
        """Return the named release, building it from historical readings if it does not exist."""
        release = self.workspace.release(name)
        return (
            release
            if release.exists()
            else build_release(self.sources.read("sensor_data"), self.workspace)
        )


LIVE_JOBS: dict[str, Callable[[LivePlant, StreamJob], StreamJob]] = {
    "land-readings": lambda plant, job: readings.land_readings(
        plant.feed("sensor_data"), job
    ),
    "fill-gaps": lambda plant, job: readings.fill_gaps(
        plant.feed("sensor_data"),
        plant.from_history(readings.LIVE_MEDIANS, readings.write_zone_medians),
        job,
    ),
    "hourly-alerts": lambda plant, job: readings.count_hourly_alerts(
        plant.feed("sensor_data"), job
    ),
    "anomalies": lambda plant, job: readings.score_anomalies(
        plant.feed("sensor_data"),
        plant.from_history(LIVE_DETECTOR, train_live_detector),
        job,
    ),
    "message-alerts": lambda plant, job: alerts.alert_on_messages(
        plant.feed("gateway_messages"), job
    ),
    "match-feeds": lambda plant, job: alerts.match_feeds(
        plant.feed("sensor_data"), plant.feed("worker_location"), job
    ),
    "compound-alerts": lambda plant, job: alerts.alert_on_feeds(
        plant.feed("sensor_data"),
        plant.feed("worker_location"),
        SafetyDataset.of(plant.sources),
        job,
    ),
    "predictions": lambda plant, job: alerts.predict_requests(
        plant.feed("risk_requests"), plant.workspace.release(RISK_MODEL), job
    ),
    "permit-check": lambda plant, job: workers.check_permits(
        plant.feed("worker_location"),
        plant.sources.read("work_permits"),
        plant.sources.read("maintenance_logs"),
        job,
    ),
    "positions": lambda plant, job: workers.track_positions(
        plant.feed("worker_location"), job
    ),
    "notifications": lambda plant, job: workers.notify_workers(
        plant.feed("worker_location"), job
    ),
}
