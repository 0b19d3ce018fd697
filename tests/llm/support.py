"""Helpers for building small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from wardlens.runtime import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Names that the operators use for intermediate or output columns.
INTERNAL_COLUMN_NAMES = """
    key label count node bucket root row ids size draw low high part first leader identity digest weight target
    _found0 _sent0 _identity0 _source0 _plan0 _draw0 _metadata _lookup_node
""".split()


def documents(spark, texts, langs=None, sources=None, ids=None):
    num_docs = len(texts)
    columns = [
        ids or range(num_docs),
        texts,
        langs or [None] * num_docs,
        sources or [None] * num_docs,
    ]
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in zip(*columns, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def with_colliding_columns(df, *extra_names):
    """Add columns that collide with internal names, plus one with a dotted name. Each column's value is its name."""
    names = [
        name
        for name in [*INTERNAL_COLUMN_NAMES, "a.b", *extra_names]
        if name not in df.columns
    ]
    return df.withColumns({name: lit(name) for name in names})


def assert_colliding_columns_preserved(rows, *overwritten):
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in {*INTERNAL_COLUMN_NAMES, "a.b"} - set(overwritten)
    )


def records(df):
    return df.toArrow().to_pylist()


def read_table_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def prose(seed, words=60, syllables=("ka", "lo", "mi", "ne", "su", "ra", "te", "vo")):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def reference_connected_components(keys, has_edge):
    """Return the minimum key in each node's connected component. `has_edge` takes two indices into `keys`."""
    min_keys = {}
    for start in sorted(range(len(keys)), key=keys.__getitem__):
        frontier = [] if start in min_keys else [start]
        min_keys.setdefault(start, keys[start])
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in range(len(keys))
                if other not in min_keys and has_edge(node, other)
            ]
            min_keys.update(dict.fromkeys(neighbors, keys[start]))
            frontier += neighbors
    return [min_keys[index] for index in range(len(keys))]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
