"""Command-line interface. Each command is a function whose parameters match the command's arguments."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens import queries
from wardlens.analyses import files
from wardlens.jobs import build, load
from wardlens.jobs.end_to_end import run_end_to_end, write_findings
from wardlens.jobs.history import history_table, update_history
from wardlens.jobs.profile import profile_deliveries
from wardlens.jobs.reconcile import reconcile_staging
from wardlens.jobs.refresh import refresh_facts
from wardlens.plans.rules import KNOWN_VINTAGES, get_checks_for_vintages
from wardlens.plans.warehouse import Warehouse
from wardlens.session import build_session
from wardlens.sources.deliveries import list_files, open_delivery, open_texts
from wardlens.sources.raw import read_all_raw_tables, read_raw
from wardlens.sources.storage import read_table
from wardlens.streaming import aggregates, facts, ingest, providers
from wardlens.streaming.base import Pace

MAX_DISPLAY_ROWS = 50
EXIT_CHECKS_FAILED = 1

STREAMS = {
    "files": ingest.start_snapshot_ingest,
    "facts": facts.start_fact_stream,
    "providers": providers.start_dimension_stream,
    "costs": aggregates.PROVIDER_COSTS.start,
    "experience": aggregates.SURVEY_PIVOT.start,
}

# Maps each report name to its (file reader, report builder) pair.
FILE_REPORTS = {
    "encodings": (open_texts, files.encoding_report),
    "headers": (
        open_delivery,
        partial(files.header_map, digit_prefix=load.SNAPSHOT_DIGIT_PREFIX),
    ),
    "charge-headers": (open_delivery, files.header_map),
    "keys": (open_delivery, files.provider_key_sets),
    "completeness": (list_files, files.delivery_completeness),
}

UPSERTED_TABLES = {
    "providers": providers.dimension_table,
    "costs": aggregates.PROVIDER_COSTS.table,
    "experience": aggregates.SURVEY_PIVOT.table,
    "history": history_table,
}

_DELIVERY_HELP = "folder of CSV files, or a file table ending in .parquet"
PATH_ARGUMENT_HELP = {
    "snapshots": f"{_DELIVERY_HELP}; one subfolder per vintage",
    "charges": f"{_DELIVERY_HELP}; each file name holds its year",
    "raw_dir": "folder of the raw tables",
    "models_dir": "folder of the stored models",
    "out_dir": "folder to write to",
}


def get_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the predefined query functions and return them by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for title, table in tables.items():
        print(title)
        table.show(MAX_DISPLAY_ROWS, truncate=48)


def _save_result(result: DataFrame, path: str | None) -> DataFrame:
    """Write the result to `path`, if given, and read it back. Fails rather than overwriting an existing path."""
    if path is None:
        return result
    result.write.parquet(path)
    return read_table(result.sparkSession, path, result.schema)


def _get_exit_code(check_run: build.CheckRun) -> int:
    _show_tables(
        {"checks that did not pass": check_run.report.filter("status != 'pass'")}
    )
    return EXIT_CHECKS_FAILED if check_run.failed else 0


def profile(
    spark: SparkSession, snapshots: str, out_dir: str, charges: str | None
) -> None:
    """Profile delivered files, roster churn and key coverage before loading."""
    _show_tables(profile_deliveries(spark, snapshots, charges, out_dir))


def inspect_files(
    spark: SparkSession, name: str, delivery: str, save: str | None
) -> None:
    """Report the encodings, column names, provider keys or completeness of delivered files."""
    read_files, build_report = FILE_REPORTS[name]
    _show_tables({name: _save_result(build_report(read_files(spark, delivery)), save)})


def load_snapshots(spark: SparkSession, snapshots: str, raw_dir: str) -> None:
    """Load snapshot files into their seven raw tables."""
    _show_tables(
        {
            "loaded": load.audit_tables(
                spark, load.load_snapshots(spark, snapshots, raw_dir)
            )
        }
    )


def load_charges(spark: SparkSession, charges: str, raw_dir: str) -> None:
    """Load yearly charge files into the raw charges table."""
    _show_tables(
        {"loaded": load.audit_tables(spark, load.load_charges(spark, charges, raw_dir))}
    )


def build_models(
    spark: SparkSession,
    raw_dir: str,
    models_dir: str,
    gate: bool,
    vintages: Sequence[str],
) -> int:
    """Build the models. With --gate, check each in turn and exit with 1 if an error-level check fails."""
    if not gate:
        build.build_models(spark, raw_dir, models_dir)
        _show_tables({"models": build.describe_models(spark)})
        return 0
    result = build.build_gated(
        spark, raw_dir, models_dir, get_checks_for_vintages(vintages)
    )
    _show_tables({"models": result.summary})
    return _get_exit_code(result.checks)


def check(
    spark: SparkSession, raw_dir: str, models_dir: str, vintages: Sequence[str]
) -> int:
    """Check built models and store the report and violations. Exits with 1 if an error-level check fails."""
    warehouse = build.register_built_models(spark, raw_dir, models_dir)
    check_run = build.check_models(
        spark, warehouse, models_dir, get_checks_for_vintages(vintages)
    )
    build.write_violations(spark, warehouse, check_run, models_dir)
    return _get_exit_code(check_run)


def analyse(spark: SparkSession, raw_dir: str, models_dir: str, out_dir: str) -> None:
    """Write the three main analyses of built models."""
    _show_tables(
        write_findings(
            spark, build.register_built_models(spark, raw_dir, models_dir), out_dir
        )
    )


def run_all(
    spark: SparkSession,
    snapshots: str,
    charges: str,
    out_dir: str,
    arrived_before: datetime.datetime | None,
    vintages: Sequence[str],
) -> None:
    """Load, build, check and analyse end to end. Failed checks are shown but do not fail the run."""
    result = run_end_to_end(
        spark,
        snapshots,
        charges,
        out_dir,
        arrived_before,
        get_checks_for_vintages(vintages),
    )
    _get_exit_code(result.checks)
    _show_tables(result.findings)


def refresh(
    spark: SparkSession, raw_dir: str, models_dir: str, vintage: list[str]
) -> None:
    """Rebuild only the given vintages of the stored fact table."""
    warehouse = Warehouse(
        lambda table: read_raw(spark, raw_dir, table).filter(
            col("vintage").isin(vintage)
        )
    )
    refreshed = refresh_facts(warehouse, models_dir).filter(
        col("vintage").isin(vintage)
    )
    _show_tables({"refreshed": refreshed.groupBy("vintage").count()})


def history(
    spark: SparkSession, raw_dir: str, out_dir: str, redo_from: datetime.date | None
) -> None:
    """Merge new roster vintages into the provider history."""
    versions = update_history(
        Warehouse.open(spark, raw_dir)["stg_provider"], out_dir, redo_from
    )
    _show_tables(
        {"versions": versions.groupBy("valid_from").count().orderBy("valid_from")}
    )


def reconcile(spark: SparkSession, raw_dir: str, out_dir: str) -> None:
    """Write the raw rows that staging drops, with their reasons."""
    _show_tables(
        {"rows": reconcile_staging(spark, read_all_raw_tables(spark, raw_dir), out_dir)}
    )


def stream(
    spark: SparkSession, name: str, source: str, out_dir: str, every: str | None
) -> None:
    """Process new data since the last run, or run continuously with --every."""
    STREAMS[name](spark, source, out_dir, Pace(every)).awaitTermination()


def export(spark: SparkSession, name: str, kept_in: str, path: str) -> None:
    """Export the current rows of a table maintained by a stream or the history job as plain Parquet."""
    _show_tables(
        {name: _save_result(UPSERTED_TABLES[name](spark, kept_in).read(), path)}
    )


def query(spark: SparkSession, name: str, data_dir: str, save: str | None) -> None:
    """Run a predefined query."""
    result = get_query_catalog()[name](spark, data_dir)
    _show_tables({name: _save_result(result, save)})


def sql(
    spark: SparkSession, raw_dir: str, models_dir: str, statement: str, save: str | None
) -> None:
    """Run a Spark SQL statement against the built models, which are available as views by name."""
    build.register_built_models(spark, raw_dir, models_dir)
    result = spark.sql(statement)
    _show_tables({"result": _save_result(result, save)})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wardlens", description="Hospital cost and quality analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *path_args: str, **options: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **options
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=PATH_ARGUMENT_HELP[path_arg])
        return subparser

    add_command("profile", profile, "snapshots", "out_dir").add_argument(
        "--charges", help=PATH_ARGUMENT_HELP["charges"]
    )
    add_command("load-snapshots", load_snapshots, "snapshots", "raw_dir")
    add_command("load-charges", load_charges, "charges", "raw_dir")
    build_parser = add_command("build", build_models, "raw_dir", "models_dir")
    build_parser.add_argument(
        "--gate", action="store_true", help="skip the models downstream of a failed one"
    )
    check_parser = add_command("check", check, "raw_dir", "models_dir")
    add_command("analyse", analyse, "raw_dir", "models_dir", "out_dir")
    run_parser = add_command("run", run_all, "snapshots", "charges", "out_dir")
    run_parser.add_argument(
        "--arrived-before",
        type=datetime.datetime.fromisoformat,
        help="ignore files that arrived from this time on",
    )
    for subparser in (build_parser, check_parser, run_parser):
        subparser.add_argument(
            "--vintages",
            type=lambda value: value.split(","),
            default=",".join(KNOWN_VINTAGES),
            help="the vintages that the checks accept (default: %(default)s)",
        )
    add_command("refresh-facts", refresh, "raw_dir", "models_dir").add_argument(
        "vintage", nargs="+", help="yyyy-MM-dd"
    )
    add_command("history", history, "raw_dir", "out_dir").add_argument(
        "--redo-from",
        type=datetime.date.fromisoformat,
        help="merge this corrected vintage and all later ones again",
    )
    add_command("reconcile", reconcile, "raw_dir", "out_dir")

    inspect_parser = add_command("inspect", inspect_files)
    inspect_parser.add_argument("name", choices=FILE_REPORTS)
    inspect_parser.add_argument("delivery", help=_DELIVERY_HELP)

    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "source",
        help="the delivery for 'files'; otherwise the folder of the raw tables",
    )
    stream_parser.add_argument("out_dir", help=PATH_ARGUMENT_HELP["out_dir"])
    stream_parser.add_argument(
        "--every", help="interval between batches, such as '5 minutes'"
    )

    export_parser = add_command("export", export)
    export_parser.add_argument("name", choices=UPSERTED_TABLES)
    export_parser.add_argument(
        "kept_in", help="the out_dir of the stream or the history job"
    )
    export_parser.add_argument("path", help="new path to write the table to")

    catalog = dict(sorted(get_query_catalog().items()))
    query_help = "\n".join(
        f"  {name:30} {function.__doc__}" for name, function in catalog.items()
    )
    query_parser = add_command(
        "query",
        query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=catalog, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "data_dir", help="folder of the raw tables or the file tables"
    )
    sql_parser = add_command("sql", sql, "raw_dir", "models_dir")
    sql_parser.add_argument("statement")
    for subparser in (inspect_parser, query_parser, sql_parser):
        subparser.add_argument(
            "--save", help="new path to write the whole result to, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return arguments.pop("action")(build_session(), **arguments) or 0
