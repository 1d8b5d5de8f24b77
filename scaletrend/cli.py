"""Command-line interface. Each command maps to a library function, and its options to that function's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scaletrend.clock import Clock
from scaletrend.jobs import (
    daily,
    erasure,
    exports,
    feeds,
    imports,
    maintenance,
    manual,
    publish,
    reconcile,
    scheduled,
)
from scaletrend.operators.charts import PRESETS
from scaletrend.operators.trends import METHODS
from scaletrend.plans.catalog import QUERIES
from scaletrend.session import session_builder
from scaletrend.sources.store import ARCHIVED_INPUTS
from scaletrend.streaming import archive, ingest, live_tables
from scaletrend.streaming.runner import StreamOptions


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    clock: Clock,
    output_path: str | None = None,
) -> None:
    """Run a predefined query on a snapshot directory, and write the result as Parquet or show its first rows."""
    query_fn = QUERIES[name]
    kwargs = (
        {"clock": clock} if "clock" in inspect.signature(query_fn).parameters else {}
    )
    result = query_fn(spark, data_dir, **kwargs)
    if output_path is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output_path)


COMMANDS = (
    scheduled.sync_all_sources,
    scheduled.sync_and_refresh_page,
    reconcile.reconcile_sync_run,
    feeds.sync_summary_feed,
    feeds.sync_group_feed,
    feeds.backfill_summary_feed,
    manual.ingest_manual_entries,
    imports.import_documents,
    exports.export_documents,
    exports.current_export,
    daily.refresh_daily,
    daily.materialize_daily,
    publish.publish_progress_page,
    publish.refresh_page,
    publish.republish_changed_settings,
    ingest.stream_all_sources,
    ingest.stream_summary_feed,
    ingest.stream_group_feed,
    ingest.stream_manual_entries,
    archive.archive_input,
    live_tables.stream_daily_means,
    live_tables.stream_progress,
    live_tables.stream_feed_health,
    live_tables.stream_weighin_sessions,
    live_tables.stream_refresh_signals,
    maintenance.adopt_store,
    maintenance.compact_store,
    erasure.erase_subjects,
    erasure.erased_files,
    live_tables.compact_live_tables,
    query,
)

# argparse settings for each parameter. Its default, and whether it is required, come from the function signature.
_OPTIONS = {
    "store_path": {
        "help": "folder of the measurement log, markers, quarantine and daily means"
    },
    "subjects_path": {
        "help": "Parquet table of subjects and their competition settings"
    },
    "feed_path": {"help": "folder of the feed's landed JSON files"},
    "summary_path": {"help": "folder of the summary feed's landed JSON files"},
    "group_path": {"help": "folder of the group feed's landed JSON files"},
    "entries_path": {"help": "folder of hand-typed entries"},
    "documents_path": {"help": "folder of exported JSON documents"},
    "landed_path": {"help": "folder of landed files"},
    "kind": {"choices": ARCHIVED_INPUTS, "help": "what the landed files hold"},
    "export_path": {"help": "folder of the exports of the log"},
    "gzipped": {
        "action": argparse.BooleanOptionalAction,
        "help": "compress the files; default: as the last export",
    },
    "closed_path": {"help": "Parquet table with the subject_id of each closed account"},
    "log_path": {"help": "Parquet files of measurements"},
    "markers_path": {"help": "Parquet table of sync markers"},
    "cache_path": {"help": "folder of the cached daily means"},
    "page_path": {"help": "folder of the published tables"},
    "live_path": {"help": "folder of the tables that streams keep current"},
    "data_dir": {"help": "snapshot folder"},
    "output_path": {"help": "new folder for the result"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "file_format": {"choices": ["json", "csv"], "help": "format of the entry files"},
    "today": {
        "type": date.fromisoformat,
        "help": "the day around which view windows lie, as yyyy-MM-dd",
    },
    "method": {"choices": METHODS, "help": "kind of trend"},
    "preset": {"choices": PRESETS, "help": "view window of the value ranges"},
    "show_trends": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to publish the trend series",
    },
    "max_age": {
        "type": lambda text: timedelta(seconds=float(text)),
        "help": "seconds until cached rows are stale",
    },
    "forced": {
        "nargs": "+",
        "metavar": "SUBJECT_ID",
        "help": "subjects to rebuild however fresh they are",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = session_builder(f"scaletrend {args.function.__name__}").getOrCreate()
    _handle_result(args.function(spark, **_build_job_kwargs(spark, args)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scaletrend", description="Smart-scale ingestion and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=job)
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name in _OPTIONS:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            flag = name.removesuffix("_path").replace("_", "-")
            parser.add_argument(f"--{flag}", dest=name, **kwargs, **_OPTIONS[name])
        elif name == "clock":
            parser.add_argument(
                "--now",
                type=datetime.fromisoformat,
                help="ISO time with offset; default: real time",
            )
            parser.add_argument(
                "--zone", default="UTC", help="time zone in which days are cut"
            )
        elif name == "options":
            parser.add_argument(
                "--checkpoint",
                required=True,
                help="the stream's own folder on shared storage",
            )
            parser.add_argument(
                "--interval",
                help='such as "1 minute"; default: stop after the files that are there',
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="most files in one micro-batch"
            )


def _build_job_kwargs(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    def get_clock() -> Clock:
        return Clock(args.now, args.zone) if args.now else Clock.current(args.zone)

    kwargs = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    is_stream = "checkpoint" in args
    if is_stream:
        kwargs["options"] = StreamOptions(
            args.checkpoint, args.interval, args.files_per_batch
        )
    if "now" in args:
        kwargs["clock"] = get_clock if is_stream else get_clock()
    if kwargs.get("forced"):
        kwargs["forced"] = spark.createDataFrame(
            [(subject_id,) for subject_id in args.forced], "subject_id string"
        )
    return kwargs


def _handle_result(result: DataFrame | StreamingQuery | list[str] | str | None) -> None:
    """Await a streaming query or print returned paths. DataFrames are not evaluated, as they may be entire tables."""
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, str):
        print(result)
    elif isinstance(result, list):
        for path in result:
            print(path)
