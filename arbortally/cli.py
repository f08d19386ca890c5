"""Aggregations, comparisons and reports for yearly tree-treatment campaigns."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from arbortally.functions.encoding import LATIN_1, UTF_8
from arbortally.jobs import csv_reports
from arbortally.jobs.campaign_export import export_campaigns
from arbortally.jobs.campaign_load import CampaignTable
from arbortally.jobs.corrected_treatments import CorrectedTreatments
from arbortally.jobs.report_batch import write_campaign_reports
from arbortally.jobs.running_counts import RunningCounts
from arbortally.jobs.upload_counts import UploadCounts
from arbortally.plans.deliveries import audit_files, reconcile_deliveries
from arbortally.plans.master_list import master_list
from arbortally.queries.catalog import QUERIES
from arbortally.scratch import is_local, scratch_scope
from arbortally.sources.csv_lines import read_lines_with_headers
from arbortally.sources.csv_records import Reading
from arbortally.sources.line_archive import restore_files
from arbortally.sources.tables import stream_parquet
from arbortally.streaming import treatments as live
from arbortally.streaming.corrections import CorrectedCounts
from arbortally.streaming.files import FileCounts, stream_inboxes
from arbortally.streaming.job import StreamingJob

Arguments = argparse.Namespace

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which Spark generates for wide typed schemas.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_STREAMING_JOBS = {
    "top_parks": live.TopParks,
    "park_list": live.ParkList,
    "daily_counts": live.DailyCounts,
    "distinct_trees": live.DistinctTrees,
}
_READERS = {
    "strict": lambda encoding: csv_reports.make_header_reader(Reading.STRICT, encoding),
    "lenient": lambda encoding: csv_reports.make_header_reader(
        Reading.LENIENT, encoding
    ),
    "positional": lambda encoding: csv_reports.make_positional_reader(
        encoding=encoding
    ),
    "shared-header": lambda encoding: csv_reports.make_shared_header_reader(
        encoding=encoding
    ),
    "multiline": lambda encoding: csv_reports.make_shared_header_reader(
        encoding=encoding, multiLine=True
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command and clean up its scratch directories."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name}: {_docstring_summary(query)}")
        return
    with scratch_scope():
        args.run(spark or _create_spark_session(args.conf), args)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    reader = _READERS[args.reading](args.encoding)
    if args.command in csv_reports.LIST_REPORTS and args.output:
        csv_reports.LIST_REPORTS[args.command](spark, *args.path, args.output, reader)
    else:
        result = csv_reports.collect_report(
            spark, args.command, *args.path, reader=reader
        )
        print(result, end="\n" if isinstance(result, int) else "")


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Count the blank, header, short, long and good lines in each CSV file."""
    lines_by_campaign = {
        year: read_lines_with_headers(spark, path, args.encoding)
        for year, path in args.campaign
    }
    _write_or_show(audit_files(lines_by_campaign), args.output)


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Restore files from a Parquet line archive to a new directory."""
    restore_files(spark.read.parquet(args.archive), args.output)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load campaign CSV files into a typed table and list the quarantined lines."""
    table = CampaignTable(spark, args.table)
    table.load(dict(args.campaign), args.encoding, args.run_id)
    _write_or_show(table.quarantine(), args.output)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a Parquet treatments table to CSV, partitioned by campaign."""
    export_campaigns(spark.read.parquet(args.treatments), args.output)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Reconcile campaign CSV files against a Parquet treatments table at the tree level."""
    lines_by_campaign = {
        year: read_lines_with_headers(spark, path, args.encoding)
        for year, path in args.campaign
    }
    _write_or_show(
        reconcile_deliveries(lines_by_campaign, spark.read.parquet(args.treatments)),
        args.output,
    )


def _write_reports(spark: SparkSession, args: Arguments) -> None:
    """Write the six reports for each campaign in a Parquet table, skipping completed reports."""
    summary_df = write_campaign_reports(
        spark.read.parquet(args.treatments), args.output
    )
    _list_reports(summary_df)


def _resolve(spark: SparkSession, args: Arguments) -> None:
    """Resolve raw names to canonical parks, then write the master list and resolved reports."""
    treatments_df = spark.read.parquet(args.treatments)
    register_df = spark.read.parquet(args.register)
    pairs_df = spark.read.parquet(args.pairs)
    master_df = master_list(treatments_df, register_df, pairs_df)
    master_df.write.parquet(f"{args.output}/master_list")
    summary_df = write_campaign_reports(
        treatments_df, f"{args.output}/reports", master_df
    )
    _list_reports(summary_df)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge a change feed into the treatments table, initializing the table if needed."""
    table = CorrectedTreatments(spark, args.table)
    table.create(spark.read.parquet(args.treatments))
    table.apply(spark.read.parquet(args.changes))
    _write_or_show(table.read(), args.output)


def _add_delivery(spark: SparkSession, args: Arguments) -> None:
    """Idempotently add a delivery of treatment rows to the stored per-park counts."""
    counts = RunningCounts(spark, args.table)
    counts.add(args.delivery_id, spark.read.parquet(args.treatments))
    _write_or_show(counts.read(), args.output)


def _add_uploads(spark: SparkSession, args: Arguments) -> None:
    """Add uploaded files to the stored per-park counts; re-uploads replace earlier versions."""
    counts = UploadCounts(spark, args.table)
    counts.add(spark.read.parquet(args.uploads))
    _write_or_show(counts.read(), args.output)


def _watch_files(spark: SparkSession, args: Arguments) -> None:
    """Update per-park counts as CSV files arrive in the campaign directories."""
    stream_df = stream_inboxes(spark, dict(args.campaign), args.files_per_batch)
    _run_streaming_job(FileCounts(spark, args.table), stream_df, args)


def _watch_treatments(spark: SparkSession, args: Arguments) -> None:
    """Update the selected result from a Parquet stream of treatment rows."""
    stream_df = stream_parquet(spark, args.treatments, args.files_per_batch)
    _run_streaming_job(_STREAMING_JOBS[args.result](spark, args.table), stream_df, args)


def _watch_common(spark: SparkSession, args: Arguments) -> None:
    """Emit each park as soon as it has appeared in both treatment streams."""
    stream_dfs = [
        stream_parquet(spark, path, args.files_per_batch) for path in args.inputs
    ]
    _run_streaming_job(
        live.CommonParks(spark, args.table), live.CommonParks.both(*stream_dfs), args
    )


def _watch_changes(spark: SparkSession, args: Arguments) -> None:
    """Update per-park counts from a Parquet stream of corrections."""
    counts = CorrectedCounts(spark, args.table)
    counts.create(spark.read.parquet(args.treatments))
    _run_streaming_job(
        counts, stream_parquet(spark, args.changes, args.files_per_batch), args
    )


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query against the tables in a data directory."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)


def _run_streaming_job(
    job: StreamingJob, stream_df: DataFrame, args: Arguments
) -> None:
    job.start(stream_df, args.every).awaitTermination()
    _write_or_show(job.read(), args.output)


def _list_reports(summary_df: DataFrame) -> None:
    """Print the full report summary, which has six rows per campaign."""
    summary_df.orderBy("campaign", "report").show(summary_df.count(), truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=False)


def _create_spark_session(config_overrides: Sequence[tuple[str, str]]) -> SparkSession:
    builder = SparkSession.builder.appName("arbortally")
    spark = builder.config(
        map={**_SPARK_CONFIG, **dict(config_overrides)}
    ).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # With the default, a stream would commit 200 state stores per micro-batch on one machine.
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_campaign_path(text: str) -> tuple[int, str]:
    year, path = _parse_key_value(text)
    if not year.isdecimal():
        raise argparse.ArgumentTypeError(f"{year!r} is not a year")
    return int(year), path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arbortally", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a Spark setting, KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    argument_options = {
        "campaign": {
            "nargs": "+",
            "type": _parse_campaign_path,
            "metavar": "YEAR=PATH",
        },
        "name": {"choices": QUERIES, "metavar": "NAME"},
        "result": {"choices": _STREAMING_JOBS},
        "inputs": {"nargs": 2, "metavar": "treatments"},
        "table": {"help": "the folder in which the job keeps its result"},
        "--encoding": {"choices": (UTF_8, LATIN_1), "default": UTF_8},
        "--every": {
            "help": "keep running and look for files at this interval, e.g. '1 minute'"
        },
        "--files-per-batch": {"type": int},
        "--output": {
            "help": "a new folder for the whole result; else 50 rows are shown"
        },
        "--reading": {"choices": _READERS, "default": "strict"},
        "--run-id": {
            "default": "",
            "help": "repeat it to skip what a stopped run finished",
        },
    }

    def add_command(
        name: str, handler: Callable, *arguments: str, job: Callable | None = None
    ) -> None:
        summary = _docstring_summary(job or handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if job:
            n_paths = 2 if job is csv_reports.common_parks else 1
            subparser.add_argument(
                "path", nargs=n_paths, help="a CSV file, pattern or folder"
            )
        for argument in arguments:
            subparser.add_argument(argument, **argument_options.get(argument, {}))

    for name, job in csv_reports.COUNT_REPORTS.items():
        add_command(name, _run_report, "--reading", "--encoding", job=job)
    for name, job in csv_reports.LIST_REPORTS.items():
        add_command(name, _run_report, "--reading", "--encoding", "--output", job=job)
    add_command("audit", _audit, "campaign", "--encoding", "--output")
    add_command("restore", _restore, "archive", "output")
    add_command(
        "load", _load, "table", "campaign", "--encoding", "--run-id", "--output"
    )
    add_command("export", _export, "treatments", "output")
    add_command(
        "reconcile", _reconcile, "treatments", "campaign", "--encoding", "--output"
    )
    add_command("reports", _write_reports, "treatments", "output")
    add_command("resolve", _resolve, "treatments", "register", "pairs", "output")
    add_command("correct", _correct, "table", "treatments", "changes", "--output")
    add_command(
        "add_delivery", _add_delivery, "table", "delivery_id", "treatments", "--output"
    )
    add_command("add_uploads", _add_uploads, "table", "uploads", "--output")
    streaming_flags = ("--every", "--files-per-batch", "--output")
    add_command("watch_files", _watch_files, "table", "campaign", *streaming_flags)
    add_command(
        "watch_treatments",
        _watch_treatments,
        "result",
        "table",
        "treatments",
        *streaming_flags,
    )
    add_command("watch_common", _watch_common, "table", "inputs", *streaming_flags)
    add_command(
        "watch_changes",
        _watch_changes,
        "table",
        "treatments",
        "changes",
        *streaming_flags,
    )
    add_command("query", _run_query, "name", "data_dir", "--output")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser
