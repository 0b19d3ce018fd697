"""Helpers for building test inputs and comparing results. All hospitals, names and amounts in the tests are synthetic."""

import collections
import contextlib
import csv
import datetime
import io
import math
import re
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.functions.csv_text import NULL_TOKENS
from wardlens.queries.statements import inline_model_dependencies
from wardlens.sources.deliveries import FILE_TABLE_SCHEMA
from wardlens.sources.raw import CHARGES, RAW_TABLES, SNAPSHOT_TABLES

V1, V2, V3, V4 = VINTAGES = ("2023-01-06", "2024-01-31", "2025-02-19", "2026-02-25")
TABLE_BY_FILE_NAME = {table.file_name: table.name for table in SNAPSHOT_TABLES}


def _write_part_file(folder, name, table):
    path = Path(folder) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")


def append_raw(folder, **tables):
    """Append rows, given as dicts, to each named raw table as one Parquet part file."""
    for name, records in tables.items():
        _write_part_file(
            folder,
            name,
            pa.Table.from_pylist(records, to_arrow_schema(RAW_TABLES[name].schema)),
        )
    return str(folder)


def write_raw(folder, **tables):
    """Write all eight raw tables, leaving unspecified tables empty."""
    return append_raw(folder, **{name: tables.get(name, []) for name in RAW_TABLES})


def append_files(folder, name, files):
    """Append rows, given as dicts, to a file table."""
    defaults = {"arrived_at": datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)}
    _write_part_file(
        folder,
        name,
        pa.Table.from_pylist(
            [defaults | file for file in files], to_arrow_schema(FILE_TABLE_SCHEMA)
        ),
    )
    return f"{folder}/{name}.parquet"


def write_file_tree(folder, files):
    """Write a mapping of relative path to bytes as a directory tree."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for relative_path, content in files.items():
        path = Path(folder) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def provider(facility_id, vintage=V4, stars=None, ownership=None, **extra_fields):
    return {
        "facility_id": facility_id,
        "vintage": vintage,
        "hospital_overall_rating": stars,
        "hospital_ownership": ownership,
        **extra_fields,
    }


def measure(facility_id, measure_id, score, vintage=V4, **extra_fields):
    return {
        "facility_id": facility_id,
        "measure_id": measure_id,
        "score": score,
        "vintage": vintage,
        **extra_fields,
    }


def charge(ccn, discharges, amount, year="2024", code="001", **extra_fields):
    amounts = {"tot_dschrgs": str(discharges), "avg_submtd_cvrd_chrg": str(amount)}
    return {
        "rndrng_prvdr_ccn": ccn,
        "drg_cd": code,
        "release_year": year,
        **amounts,
        **extra_fields,
    }


def run_duckdb(data_dir, sql):
    """Run a DuckDB query that can reference the raw tables and any packaged SQL statement."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(inline_model_dependencies(sql)).to_arrow_table()


def rows(table):
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return [tuple(row) for row in table]


def _sort_key(row):
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    numeric = [value for value in row if isinstance(value, float | int)]
    return non_numeric, [
        float(f"{value:.9g}") if isinstance(value, float) else value
        for value in numeric
    ]


def assert_same_rows(actual, expected, slack=None):
    """Assert that the rows match, ignoring order. `slack` maps a column index to its absolute float tolerance."""
    actual, expected = (
        sorted(rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for index, (left, right) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            if isinstance(left, float) and right is not None:
                assert math.isclose(
                    left, right, rel_tol=1e-9, abs_tol=(slack or {}).get(index, 1e-9)
                ), (actual_row, expected_row)
            else:
                assert left == right, (actual_row, expected_row)


def read_file_rows(data_dir, name):
    """Return the rows of a file table that hold CSV files, as dicts."""
    return [
        file
        for file in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        if file["file_name"].endswith(".csv")
    ]


def decode(content):
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("latin-1")


def parse_csv(content):
    """Return the header and records parsed by Python's CSV reader, padding short records and mapping null tokens to None."""
    header, *records = [
        record
        for record in csv.reader(io.StringIO(decode(content), newline=""))
        if record
    ]
    padded = [record + [""] * (len(header) - len(record)) for record in records]
    return header, [
        [None if field in NULL_TOKENS else field for field in record]
        for record in padded
    ]


def reference_column_names(header, digit_prefix):
    names = []
    for field in header:
        base_name = "_".join(re.findall(r"[^\W_]+", field)).upper() or "UNNAMED"
        base_name = digit_prefix + base_name if base_name[0].isdigit() else base_name
        candidates = [
            base_name,
            *[f"{base_name}_{suffix}" for suffix in range(1, len(header) + 1)],
        ]
        names.append(next(name for name in candidates if name not in names))
    return names


def parse_csv_dicts(content, digit_prefix="C_"):
    """Parse CSV content into dicts keyed by normalized column name."""
    header, records = parse_csv(content)
    names = reference_column_names(header, digit_prefix)
    return [dict(zip(names, record, strict=True)) for record in records]


def reference_raw_records(data_dir):
    """Compute the expected column names and records of each raw table without Spark."""
    columns = collections.defaultdict(set)
    records = collections.defaultdict(list)
    for file in read_file_rows(data_dir, "snapshot_files"):
        if table := TABLE_BY_FILE_NAME.get(file["file_name"]):
            columns[table] |= {
                "VINTAGE",
                *reference_column_names(parse_csv(file["file_bytes"])[0], "C_"),
            }
            records[table] += [
                record | {"VINTAGE": file["vintage"]}
                for record in parse_csv_dicts(file["file_bytes"])
            ]
    for file in read_file_rows(data_dir, "charge_files"):
        year = file["file_name"][file["file_name"].index("20") :][:4]
        columns[CHARGES.name] |= {
            "RELEASE_YEAR",
            *reference_column_names(parse_csv(file["file_bytes"])[0], ""),
        }
        records[CHARGES.name] += [
            record | {"RELEASE_YEAR": year}
            for record in parse_csv_dicts(file["file_bytes"], "")
        ]
    return columns, records


def write_expected_raw_tables(folder, data_dir):
    """Write the raw tables expected from loading the file tables in `data_dir`."""
    _, records = reference_raw_records(data_dir)
    tables = {
        table: [
            {name.lower(): value for name, value in record.items()}
            for record in table_records
        ]
        for table, table_records in records.items()
    }
    return write_raw(folder, **tables)


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def rows_scanned(spark, data_dir):
    """Count the rows scanned from each table in `data_dir` within a `with` block, using Spark SQL metrics."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    counts = collections.Counter()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    yield counts
    listener_bus.waitUntilEmpty()
    for execution_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        if status_store.execution(execution_id).isEmpty():
            continue
        metric_values = dict(
            re.findall(
                r"\|(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString("|", "|", ""),
            )
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if table_match := re.search(
                rf"^FileScan.*{re.escape(data_dir)}/(\w+)\.parquet", node.desc()
            ):
                (rows_metric,) = [
                    metric
                    for metric in as_java(node.metrics())
                    if metric.name() == "number of output rows"
                ]
                counts[table_match[1]] += int(
                    metric_values.get(str(rows_metric.accumulatorId()), "0").replace(
                        ",", ""
                    )
                )


@contextlib.contextmanager
def shuffle_written(spark):
    """Count the shuffle `rows` and `bytes` written within a `with` block, using Spark stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    shuffle_metrics = collections.Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(status_store.lastStageAttempt, stage_ids):
        shuffle_metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
