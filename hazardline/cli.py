"""Industrial safety analytics on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hazardline import queries
from hazardline.analytics.dataset import SafetyDataset
from hazardline.plans import ingest, reports, training
from hazardline.plans.backfill import DAYS_PER_BATCH, AlertHistory
from hazardline.plans.batch import STAGES, BatchRun
from hazardline.plans.dashboard import refresh_dashboard
from hazardline.plans.dataset import IncrementalDataset
from hazardline.plans.registers import MachineRegister, PermitRegister
from hazardline.session import open_session, scratch_scope, session_settings
from hazardline.sources.csv_files import write_csv
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import WORKSPACE_SETTING, Workspace
from hazardline.streaming.feeds import FILES_PER_BATCH, send_heartbeat
from hazardline.streaming.live import WATERMARKED_FEEDS, LIVE_JOBS, LivePlant

_FOLDER_OPTIONS = {
    "sources": "folder with one <table>.parquet for each raw table",
    "workspace": "folder in which the outputs are kept",
    "csv": "folder with one <table>.csv for each of the five main tables",
    "arrived": "folder with the newly arrived rows, laid out like the sources",
    "feeds": "folder with a subfolder for each live table, into which Parquet files arrive",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazardline").setLevel(logging.INFO)
    with open_session() as spark, scratch_scope(spark):
        result = options.run(spark, options)
        if result is not None:
            result.show(options.show, truncate=False)


def _batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run the batch pipeline from raw tables to reports, or resume an interrupted run."""
    run = BatchRun(
        Sources(spark, options.sources),
        Workspace(spark, options.workspace),
        options.generated_on,
    )
    return run.run_stage(options.stage) if options.stage else run.run()


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest CSV exports as typed tables and profile their columns."""
    sources = ingest.load_csv(
        options.csv, Workspace(spark, options.workspace), options.add_ids
    )
    print(f"Sources: {sources.folder}")
    return ingest.profile_columns(sources)


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate the raw tables' schemas and report on data quality."""
    return ingest.validate_sources(
        Sources(spark, options.sources), Workspace(spark, options.workspace)
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the dashboard's views."""
    return refresh_dashboard(
        Sources(spark, options.sources), Workspace(spark, options.workspace)
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the risk requests with the stored classifier and the rules."""
    sources = Sources(spark, options.sources)
    workspace = Workspace(spark, options.workspace)
    classifier = training.get_or_train_classifier(sources, workspace)
    return training.write_predictions(
        sources.read("risk_requests"), classifier, workspace
    )


def _preview(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the first rows of the published reports."""
    return reports.preview_reports(Workspace(spark, options.workspace))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the alert history, or reprocess a single day."""
    history = AlertHistory(
        SafetyDataset.read(spark, options.sources), Workspace(spark, options.workspace)
    )
    if options.day:
        history.redo(options.day.isoformat())
    else:
        history.backfill(options.days_per_step)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge newly arrived rows into the current dataset or into a register."""
    sources = Sources(spark, options.sources)
    incoming = Sources(spark, options.arrived)
    workspace = Workspace(spark, options.workspace)
    if options.target == "dataset":
        dataset = IncrementalDataset(SafetyDataset.of(sources), workspace)
        dataset.start()
        dataset.merge(incoming.read("sensor_data"), incoming.read("worker_location"))
    elif options.target == "permits":
        register = PermitRegister(workspace)
        register.start(sources.read("work_permits"))
        register.merge(incoming.read("permit_updates"))
    else:
        MachineRegister(workspace).merge(incoming.read("maintenance_logs"))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the live feeds."""
    sources = Sources(spark, options.sources)
    workspace = Workspace(spark, options.workspace)
    plant = LivePlant(
        sources, options.feeds, workspace, options.files_per_batch, options.partitions
    )
    if options.close:
        plant.finish(options.job)
    else:
        plant.start(options.job, options.every).wait()


def _heartbeat(spark: SparkSession, options: argparse.Namespace) -> None:
    """Advance the watermark of the reading and ping feeds so that pending results are emitted."""
    for table in WATERMARKED_FEEDS:
        send_heartbeat(spark, f"{options.feeds}/{table}", table, options.time)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of an output's earlier versions, which may be deleted."""
    for folder in (
        Workspace(spark, options.workspace).journal(options.output).superseded()
    ):
        print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a predefined query and show or write its result."""
    parameters = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_parameters(options.query)
    }
    with session_settings(
        spark, {WORKSPACE_SETTING: options.workspace} if options.workspace else {}
    ):
        result = options.query(spark, options.sources, **parameters)
    if not options.output:
        return result
    if options.csv:
        write_csv(result, options.output)
    else:
        result.write.parquet(options.output)
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hazardline", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=120, help="the most result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=_FOLDER_OPTIONS[folder]
            )
        return subparser

    batch = add_command("batch", _batch, "sources", "workspace")
    batch.add_argument("--stage", choices=STAGES, help="run only this stage")
    batch.add_argument(
        "--generated-on",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the report's time",
    )

    load = add_command("load-csv", _load_csv, "csv", "workspace")
    load.add_argument(
        "--add-ids",
        action="store_true",
        help="accept files without ids and arrival times",
    )

    add_command("check", _check, "sources", "workspace")
    add_command("dashboard", _dashboard, "sources", "workspace")
    add_command("predict", _predict, "sources", "workspace")
    add_command("preview", _preview, "workspace")

    backfill = add_command("backfill", _backfill, "sources", "workspace")
    backfill.add_argument("--day", type=date.fromisoformat, help="redo only this day")
    backfill.add_argument(
        "--days-per-step",
        type=int,
        default=DAYS_PER_BATCH,
        help="days between two commits",
    )

    merge = add_command("merge", _merge, "sources", "arrived", "workspace")
    merge.add_argument("target", choices=("dataset", "permits", "machines"))

    stream = add_command("stream", _stream, "sources", "feeds", "workspace")
    stream.add_argument("job", choices=LIVE_JOBS)
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--close",
        action="store_true",
        help="the feeds have ended: release every waiting result",
    )
    mode_group.add_argument(
        "--every",
        help='keep running at this interval, such as "30 seconds"; else catch up and end',
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="the most files of a feed at once",
    )
    stream.add_argument(
        "--partitions", type=int, help="of the job's state, fixed by its first start"
    )

    heartbeat = add_command("heartbeat", _heartbeat, "feeds")
    heartbeat.add_argument(
        "time",
        type=datetime.fromisoformat,
        help="all rows received before it are in the feeds",
    )

    superseded = add_command("superseded", _superseded, "workspace")
    superseded.add_argument(
        "output",
        help="a table, report or model of the workspace, such as safety_dataset",
    )

    query_subparsers = add_command("query", _query).add_subparsers(
        required=True, metavar="name"
    )
    for name, query in sorted(queries.get_queries_by_name().items()):
        _add_query_options(
            query_subparsers.add_parser(name, help=query.__doc__.replace("%", "%%")),
            query,
        )
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add the common query options, plus one per parameter of this query, such as ``--as-of`` or ``--zone``."""
    parser.set_defaults(query=query)
    parser.add_argument("--sources", required=True, help=_FOLDER_OPTIONS["sources"])
    parser.add_argument(
        "--workspace",
        help="keep what the query stores here instead of in the scratch folder",
    )
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--csv",
        action="store_true",
        help="write CSV instead; lists are joined by semicolons",
    )
    converters = {
        datetime: datetime.fromisoformat,
        int: int,
        int | None: int,
        float: float,
    }
    for parameter in _get_query_parameters(query):
        converter = converters.get(parameter.annotation, str)
        option = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the Spark session and the source folder."""
    return list(inspect.signature(query).parameters.values())[2:]
