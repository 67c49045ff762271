"""Command-line interface: ``python -m tillhouse --help``.

Each command is a function below. Its parameters become the command's arguments and its docstring
the help text, so a scheduler can run any job by passing only paths. ``**export`` collects the two
flags that control how the merchant export is read.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import corrections, detection, feed, files, gold, months
from tillhouse.incremental.gate import ValidatedIngest
from tillhouse.incremental.renames import MerchantRenames
from tillhouse.insights.refunds import settle_refunds
from tillhouse.jobs import catalog, compaction, layers, refresh, report, summaries
from tillhouse.jobs.layers import Layers, RawInputs, read_merchants
from tillhouse.merchants.directory import ROWS_PER_BUCKET, MerchantDirectory
from tillhouse.quality import generations, layouts, quarantine
from tillhouse.registry import STREAMS, discover_queries
from tillhouse.session import build_session
from tillhouse.sources.files import validate_paths
from tillhouse.sources.tables import store

Command = Callable[..., int | None]

_COMMANDS: dict[str, Command] = {}

_ARGUMENT_HELP = {
    "transactions": "raw purchases: a Parquet file or folder",
    "merchants": "the merchant export: a CSV file or folder",
    "lines": "the lines of the delivered files: a Parquet file or folder",
    "changes": "the log of changes: a Parquet file or folder",
    "register": "the register of delivered files: a Parquet file or folder",
    "cards": "the card of each purchase: a Parquet file or folder",
    "bucket_rows": "about how many merchants a change rewrites, for a list that starts anew",
    "target_mb": "the size to aim at for each file, in MiB",
    "bronze_path": "the Bronze folder",
    "silver_path": "the Silver folder",
    "gold_path": "the folder of the Gold tables q1 to q5",
    "data_dir": "a folder with the input tables as <name>.parquet",
    "before": "take only what landed before this ISO date or time, by default in UTC",
    "month_list": "months such as 2024-11,2024-12; 'undated' stands for rows without a date",
    "interval": "keep running with a batch every so often, such as '5 minutes'",
    "output": "the folder for the result",
    "text": "a SQL query over silver_transactions, q1_top5_merchants and so on",
    "job": f"one of {', '.join(STREAMS)}",
}
_EXPORT_SWITCHES = {
    "--multi-line": "allow line breaks in quoted CSV fields",
    "--one-name-per-id": "never count a purchase twice because its merchant is listed twice",
}


def _register_command(name: str) -> Callable[[Command], Command]:
    return lambda function: _COMMANDS.setdefault(name, function)


@_register_command("ingest")
def _ingest(spark, transactions, merchants, bronze_path, **export):
    """Rebuild Bronze from the raw files."""
    layers.ingest(spark, RawInputs(transactions, merchants, **export), bronze_path)


@_register_command("transform")
def _transform(spark, bronze_path, silver_path):
    """Rebuild Silver from Bronze."""
    layers.transform(spark, bronze_path, silver_path)


@_register_command("publish")
def _publish(spark, silver_path, gold_path):
    """Rebuild the five Gold tables from Silver."""
    layers.publish(spark, silver_path, gold_path, on_stored=_print_stored)


@_register_command("refresh")
def _refresh(
    spark, transactions, merchants, bronze_path, silver_path, gold_path, **export
):
    """Rebuild all three layers from the raw files."""
    inputs = RawInputs(transactions, merchants, **export)
    refresh.refresh(
        spark,
        inputs,
        Layers(bronze_path, silver_path, gold_path),
        on_stored=_print_stored,
    )


@_register_command("restart")
def _restart(spark, gold_path):
    """Resume the latest refresh if it was interrupted."""
    refresh.restart(spark, gold_path, on_stored=_print_stored)


@_register_command("reconcile")
def _reconcile(spark, transactions, bronze_path, silver_path, gold_path):
    """Reconcile the layers against the raw purchases; exit with 1 if any month is broken."""
    paths = Layers(bronze_path, silver_path, gold_path)
    reconciliation_df = summaries.reconcile_layers(
        spark.read.parquet(transactions), paths
    )
    reconciliation_pdf = reconciliation_df.orderBy("year_month").toPandas()
    print(reconciliation_pdf.to_string(index=False))
    return int((reconciliation_pdf["status"] == "broken").any())


@_register_command("report")
def _report(spark, transactions, merchants, output, **export):
    """Write the eight sections of the business report directly from the raw files."""
    report.write_report(spark, RawInputs(transactions, merchants, **export), output)


@_register_command("sql")
def _sql(spark, silver_path, gold_path, text, *, database="tillhouse", output=None):
    """Register Silver and Gold as external tables and run a SQL query against them."""
    if output:
        validate_paths(
            spark, {"silver": silver_path, "gold": gold_path}, {"output": output}
        )
    table_paths = catalog.get_layer_table_paths(silver_path, gold_path)
    catalog.register_tables(spark, database, table_paths)
    _write_or_show(catalog.query(spark, database, text), output)


@_register_command("merge-feed")
def _merge_feed(
    spark,
    lines,
    merchants,
    bronze_path,
    silver_path,
    gold_path,
    *,
    before=None,
    **export,
):
    """Merge newly delivered feed lines into all three layers."""
    merchants_df = read_merchants(spark, merchants, **export)
    paths = Layers(bronze_path, silver_path, gold_path)
    feed.merge_feed(
        spark.read.parquet(lines), merchants_df, paths, _parse_timestamp(before)
    )


@_register_command("load-files")
def _load_files(spark, lines, merchants, silver_path, *, before=None, **export):
    """Load unprocessed files into an append-only Silver table."""
    merchants_df = read_merchants(spark, merchants, **export)
    loader = files.IncrementalFileLoader(spark, silver_path)
    print(
        f"loaded {loader.load(spark.read.parquet(lines), merchants_df, _parse_timestamp(before))} files"
    )


@_register_command("load-checked")
def _load_checked(spark, lines, register, merchants, silver_path, **export):
    """Merge valid lines from complete, well-formed files into Silver and show counts by outcome."""
    ingest = ValidatedIngest(spark, silver_path)
    merchants_df = read_merchants(spark, merchants, **export)
    ingest.run(spark.read.parquet(lines), spark.read.parquet(register), merchants_df)
    ingest.account().groupBy("outcome").count().show()


@_register_command("rename")
def _rename(spark, changes, merchants, bronze_path, silver_path, gold_path, **export):
    """Apply the merchant change log to the layers built from the given export."""
    merchants_df = read_merchants(spark, merchants, **export)
    renames = MerchantRenames(
        spark, merchants_df, Layers(bronze_path, silver_path, gold_path)
    )
    renames.apply(spark.read.parquet(changes))


@_register_command("compact")
def _compact(spark, silver_path, *, target_mb=compaction.TARGET_FILE_BYTES >> 20):
    """Compact small files in Silver's month partitions."""
    compaction.compact_silver(spark, silver_path, int(target_mb) << 20).show(
        truncate=False
    )


@_register_command("match-refunds")
def _match_refunds(spark, transactions, cards, output):
    """Match refunds to their original purchases and write the matches and monthly net sales."""
    validate_paths(
        spark, {"transactions": transactions, "cards": cards}, {"output": output}
    )
    settle_refunds(spark.read.parquet(transactions), spark.read.parquet(cards), output)


@_register_command("correct")
def _correct(spark, changes, merchants, silver_path, **export):
    """Merge logged corrections and cancellations into Silver."""
    merchants_df = read_merchants(spark, merchants, **export)
    corrections.merge_corrections(
        spark.read.parquet(changes), merchants_df, silver_path
    )


@_register_command("rerun")
def _rerun(spark, transactions, merchants, silver_path, month_list, **export):
    """Rebuild selected month partitions of Silver from the raw files."""
    merchants_df = read_merchants(spark, merchants, **export)
    selected_months = [
        None if month == "undated" else month for month in month_list.split(",")
    ]
    months.rerun_months(
        spark.read.parquet(transactions), merchants_df, silver_path, selected_months
    )


@_register_command("update-gold")
def _update_gold(spark, silver_path, gold_path):
    """Incrementally update Gold after corrections or reruns."""
    gold.update_gold(spark, silver_path, gold_path)


@_register_command("detect-changes")
def _detect_changes(spark, lines, transactions, output):
    """Write the feed lines that are new or changed compared with the purchase history."""
    validate_paths(
        spark, {"lines": lines, "transactions": transactions}, {"output": output}
    )
    feed_df = spark.read.parquet(lines)
    history_df = spark.read.parquet(transactions)
    detection.detect_changes(feed_df, history_df, output).groupBy(
        "status"
    ).count().show()


@_register_command("quarantine")
def _quarantine(spark, lines, output):
    """Split feed lines into accepted and quarantined based on whether their values parse."""
    validate_paths(spark, {"lines": lines}, {"output": output})
    results_df = quarantine.quarantine(spark.read.parquet(lines), output)
    results_df.groupBy("accepted", "reasons").count().show(truncate=False)


@_register_command("check-layouts")
def _check_layouts(spark, register, output):
    """Write the files to quarantine, each sender's schema versions, and schema drift alerts."""
    validate_paths(spark, {"register": register}, {"output": output})
    register_df = spark.read.parquet(register)
    layouts.quarantine_invalid_files(register_df, output).groupBy(
        "finding"
    ).count().show()
    layouts.track_schema_changes(register_df, output).groupBy(
        "change_kind"
    ).count().show()


@_register_command("unify")
def _unify(spark, transactions, output):
    """Copy purchase files of all schema versions into one table with the current schema."""
    validate_paths(spark, {"transactions": transactions}, {"output": output})
    store(generations.read_versioned_purchases(spark, transactions), output)


@_register_command("merge-merchants")
def _merge_merchants(
    spark, changes, output, *, merchants=None, bucket_rows=ROWS_PER_BUCKET, **export
):
    """Merge a change log into the merchant table, optionally resetting it from an export first."""
    directory = MerchantDirectory(spark, output)
    if merchants:
        validate_paths(
            spark, {"changes": changes, "merchants": merchants}, {"output": output}
        )
        directory.reset(read_merchants(spark, merchants, **export), int(bucket_rows))
    directory.apply(spark.read.parquet(changes))


@_register_command("stream")
def _stream(spark, job, inbox, output, *, merchants=None, interval=None, **export):
    """Run a streaming job over the Parquet files that arrive in a directory."""
    options = {}
    if "merchants" in inspect.signature(STREAMS[job]).parameters:
        validate_paths(spark, {"merchants": merchants}, {})
        options["merchants"] = read_merchants(spark, merchants, **export)
    STREAMS[job](spark, inbox, output, **options).run(interval)


@_register_command("query")
def _query(spark, name, data_dir, *, output=None):
    """Run a named query on a data directory; use 'queries' to list the names."""
    if output:
        validate_paths(spark, {"data": data_dir}, {"output": output})
    _write_or_show(discover_queries()[name](spark, data_dir), output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "queries":
        for query_name, function in discover_queries().items():
            print(f"{query_name:30} {_get_docstring_summary(function)}")
        return 0
    return _COMMANDS[name](spark or build_session(f"tillhouse-{name}"), **options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Card-purchase analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(function), description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_arguments(subparser, parameter)
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    help_text = _ARGUMENT_HELP.get(parameter.name)
    if parameter.kind is parameter.VAR_KEYWORD:
        for flag, flag_help in _EXPORT_SWITCHES.items():
            parser.add_argument(flag, action="store_true", help=flag_help)
    elif parameter.kind is parameter.KEYWORD_ONLY:
        parser.add_argument(
            f"--{name.replace('_', '-')}", default=parameter.default, help=help_text
        )
    else:
        choices = {"job": STREAMS, "name": discover_queries()}.get(name)
        parser.add_argument(name, choices=choices, metavar=name, help=help_text)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _print_stored(dataset: str) -> None:
    print(f"stored {dataset}")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        store(df, output)
    else:
        df.show(truncate=40)


def _parse_timestamp(text: str | None) -> datetime | None:
    if text is None:
        return None
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
