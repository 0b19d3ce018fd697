import json

import pytest

from tests.support import measure, rows, rows_scanned, shuffle_written, write_raw
from wardlens.functions.keys import surrogate_key
from wardlens.operators import checks
from wardlens.plans.rules import get_checks_by_type
from wardlens.plans.warehouse import Warehouse
from wardlens.queries.checks import check_not_null, data_test_report
from wardlens.runtime import create_local_df
from wardlens.sources.raw import RAW_TABLES, read_raw

EXPECTED_FAILURES = {
    checks.NotNull("child", "name"): 2,
    checks.Unique("child", "name"): 2,
    checks.UniqueCombination("child", ("name", "stars")): 1,
    checks.AcceptedValues("child", "name", ("a", "b")): 1,
    checks.AcceptedRange("child", "stars", 1, 5): 2,
    checks.AcceptedRange("child", "stars", 1, 5, where="name = 'z'"): 1,
    checks.Relationship("child", "name", "parent", "id", severity=checks.WARN): 3,
    checks.NotNull("parent", "id"): 0,
}


@pytest.fixture(scope="module")
def tables(spark):
    child_rows = [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("b", 5),
        ("z", 6),
        ("z", 3),
        (None, None),
        (None, None),
    ]
    return {
        "child": create_local_df(spark, child_rows, "name string, stars int"),
        "parent": create_local_df(spark, [["a"], ["a"]], "id string"),
    }


@pytest.fixture(scope="module")
def results(spark, tables):
    return checks.run_checks(spark, tables, list(EXPECTED_FAILURES))


def test_each_check_type_detects_violations(tables, results):
    assert {result.check: result.failures for result in results} == EXPECTED_FAILURES
    assert {
        check: check.violations(tables).count() for check in EXPECTED_FAILURES
    } == EXPECTED_FAILURES


def test_not_null_checks_register_violation_views(spark, empty_dir):
    session = spark.newSession()
    views = {
        f"null_{model}_{column}"
        for model, column, *_ in rows(check_not_null(session, empty_dir))
    }
    assert len(views) == 18 and all(map(session.catalog.tableExists, views))


def test_overall_status_reflects_highest_failure_severity(results):
    assert [checks.get_overall_status(results[start:]) for start in (0, -2, -1)] == [
        "error",
        "warn",
        "pass",
    ]
    assert checks.get_overall_status([]) == "pass"


def test_violations_are_listed_with_their_check(spark, tables, results):
    violations = rows(checks.union_violations(spark, tables, results))
    assert len(violations) == sum(EXPECTED_FAILURES.values())
    (duplicate,) = [
        json.loads(violation)
        for _, check_type, _, violation in violations
        if check_type == "unique_combination"
    ]
    assert duplicate == {"name": None, "stars": None, "occurrences": 2}


def test_report_scans_each_raw_table_at_most_three_times(spark, tiny_dir):
    with rows_scanned(spark, tiny_dir) as scanned:
        assert data_test_report(spark, tiny_dir).count() == 33
    scan_counts = {
        name: scanned[name] / read_raw(spark, tiny_dir, table).count()
        for name, table in RAW_TABLES.items()
    }
    assert all(1 <= count <= 3 for count in scan_counts.values()), scan_counts


@pytest.mark.parametrize("model", ["int_quality_measures", "fct_quality"])
def test_measure_key_uniqueness_check_avoids_shuffling_hashes(spark, tmp_path, model):
    scores = [
        measure(str(key), f"HAI_{number}", "1")
        for key in range(500)
        for number in range(20)
    ]
    warehouse = Warehouse.open(
        spark, write_raw(tmp_path, infections=scores + scores[:3])
    )
    (declared_check,) = [
        check for check in get_checks_by_type(checks.Unique) if check.model == model
    ]

    def measure_shuffle_bytes(check):
        with shuffle_written(spark) as shuffle_metrics:
            assert checks.run_checks(spark, warehouse, [check]) == [(check, 10_003, 3)]
        return shuffle_metrics["bytes"]

    assert (
        measure_shuffle_bytes(declared_check)
        < measure_shuffle_bytes(checks.Unique(model, declared_check.column)) / 2
    )


@pytest.mark.parametrize(
    "hashed, others, failures",
    [
        ([], [], 0),
        ([("a", "b")] * 3 + [("A", "b"), ("", "b")], [], 1),
        ([("a-b", "c"), ("a", "b-c")], [], 1),
        ([(None, None)] * 2 + [(None, "d"), ("<null>", "d"), ("a", "d")], [], 2),
        ([("a", "b")], [("a", "b", None)] * 2, 0),
        ([("a", "b")], [("a", "b", "x"), ("a", "b", "y")], 0),
        (
            [("a", "b")] * 2,
            [("c", "d", "x"), ("e", "f", "x"), ("g", "h", "y"), ("i", "j", "y")],
            3,
        ),
    ],
    ids=[
        "empty",
        "repeats",
        "parts that join alike",
        "null parts",
        "null keys",
        "wrong keys",
        "repeated wrong keys",
    ],
)
def test_surrogate_key_check_matches_generic_unique_check(
    spark, hashed, others, failures
):
    hashed_df = create_local_df(spark, hashed, "one string, two string").withColumn(
        "key", surrogate_key("one", "two")
    )
    tables = {
        "facts": hashed_df.union(
            create_local_df(spark, others, "one string, two string, key string")
        )
    }
    null_counts = {
        "one": sum(value is None for value, _ in hashed),
        "key": sum(key is None for *_, key in others),
    }
    for check in (
        checks.UniqueSurrogateKey("facts", "key", ("one", "two")),
        checks.Unique("facts", "key"),
    ):
        results = checks.run_checks(
            spark,
            tables,
            [check, *[checks.NotNull("facts", name) for name in null_counts]],
        )
        assert [result.failures for result in results] == [
            failures,
            *null_counts.values(),
        ]
        assert results[0].rows_checked == len(hashed) + len(others)


def test_orphans_are_counted_without_shuffling_every_row(split_spark):
    tables = {
        "child": split_spark.range(10_000, numPartitions=2).selectExpr(
            "nullif(id % 10, 9) AS owner"
        ),
        "parent": split_spark.range(6, numPartitions=1),
    }
    check = checks.Relationship("child", "owner", "parent", "id")
    with shuffle_written(split_spark) as shuffle_metrics:
        assert checks.run_checks(split_spark, tables, [check]) == [
            (check, 10_000, 3_000)
        ]
    assert 0 < shuffle_metrics["rows"] < 100


@pytest.mark.parametrize(
    "links, orphans",
    [
        ([], 0),
        ([(None, None)] * 2, 0),
        ([(None, "a")] * 2, 2),
        ([("a", "a"), ("a", "A"), ("b", ""), ("c", "b")], 2),
    ],
)
def test_orphan_count_matches_violation_rows(spark, links, orphans):
    tables = {"units": create_local_df(spark, links, "id string, owner string")}
    check = checks.Relationship("units", "owner", "units", "id")
    assert check.count_failures(tables) == check.violations(tables).count() == orphans
