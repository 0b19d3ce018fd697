import pytest

from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    prose,
    with_colliding_columns,
)
from wardlens.llm.__main__ import QUERIES, main
from wardlens.runtime import create_local_df

RESULT_COLUMNS = (
    "held_out",
    "score",
    "predicted",
    "fingerprint",
    "shard",
    "taken",
    "spans",
    "n_tokens",
    "rank",
    "kept",
)


@pytest.fixture(scope="module", params=[4, 0], ids=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    """Write empty tables, or tables with nulls and colliding column names. Return their directory and row count."""
    path = tmp_path_factory.mktemp("corpus")
    texts = [prose(1), prose(1), None, ""]
    vectors = [(0, [1.0], None), (50, [1.0], 1), (50, [1.0], 1), (1, [-1.0], 1)]
    tables = {
        "documents": documents(
            spark, texts, ["aa", None] * 2, ["x", None] * 2, [1, 2, 3, None]
        ),
        "labels": create_local_df(
            spark, [(1, 1, 1), (1, 0, 0), (3, None, None), (None, 1, 0)], LABELS_SCHEMA
        ),
        "embeddings": create_local_df(spark, vectors, EMBEDDINGS_SCHEMA),
    }
    for name, df in tables.items():
        with_colliding_columns(df, *RESULT_COLUMNS).limit(request.param).write.parquet(
            str(path / f"{name}.parquet")
        )
    return str(path), request.param


@pytest.mark.parametrize("name", QUERIES)
def test_cli_runs_each_query_on_edge_case_and_empty_tables(
    spark, folder, tmp_path, name
):
    data_dir, expected_count = folder
    main([name, data_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == expected_count
