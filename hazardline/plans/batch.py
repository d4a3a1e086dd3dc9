"""End-to-end batch pipeline: raw tables to dataset, risk model, anomaly report and daily report."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from hazardline.analytics.dataset import SOURCE_TABLES
from hazardline.plans.anomalies import publish_anomaly_report
from hazardline.plans.dataset import build_dataset, read_dataset
from hazardline.plans.reports import (
    CSV_REPORTS,
    publish_safety_report,
    read_published_report,
)
from hazardline.plans.training import Experiment, train_and_compare
from hazardline.session import scratch_scope
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Pipeline stages in execution order, mapped to their output tables.
STAGES = {
    "dataset": ("safety_dataset",),
    "model": ("model_comparison", "confusion_matrix"),
    "anomalies": ("anomaly_report",),
    "report": ("daily_summary", "daily_safety_alerts"),
}


@dataclass(frozen=True)
class BatchRun:
    """Runs the pipeline from a source folder into a workspace. Stages share data only through persisted tables."""

    sources: Sources
    workspace: Workspace
    generated_on: datetime

    def run(self) -> DataFrame:
        """Run all stages and return ``outputs()``, resuming any incomplete run on the same sources."""
        self.sources.check(*SOURCE_TABLES)
        journal = self.workspace.journal("batch_runs")
        progress = journal.latest()
        if not progress.get("pending") or progress["sources"] != self.sources.folder:
            progress = journal.record(
                progress, sources=self.sources.folder, pending=list(STAGES)
            )
        while progress["pending"]:
            stage, *remaining_stages = progress["pending"]
            self.run_stage(stage)
            progress = journal.record(progress, pending=remaining_stages)
        return self.outputs()

    def run_stage(self, stage: str) -> None:
        """Run a single stage. Every stage after the first requires the persisted dataset."""
        log.info("Running stage %s", stage)
        with scratch_scope(self.workspace.spark):
            match stage:
                case "dataset":
                    build_dataset(self.sources, self.workspace)
                case "model":
                    train_and_compare(
                        Experiment.prepare(read_dataset(self.workspace).rows()),
                        self.workspace,
                    )
                case "anomalies":
                    publish_anomaly_report(
                        read_dataset(self.workspace).rows(), self.workspace
                    )
                case "report":
                    publish_safety_report(
                        read_dataset(self.workspace), self.workspace, self.generated_on
                    )
                case _:
                    raise ValueError(
                        f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
                    )

    def outputs(self) -> DataFrame:
        """Return the name, stage number and persisted row count of each output table."""
        counts = [
            self._read(name).selectExpr(
                f"'{name}' AS output_name",
                f"{stage_no} AS stage",
                "count(*) AS row_count",
            )
            for stage_no, table_names in enumerate(STAGES.values(), start=1)
            for name in table_names
        ]
        return reduce(DataFrame.union, counts)

    def _read(self, name: str) -> DataFrame:
        if name in CSV_REPORTS:
            return read_published_report(self.workspace, name)
        return self.workspace.table(name).read()
