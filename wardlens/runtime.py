"""Job runtime utilities: shared scratch space, checkpoints and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Hashable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial, wraps
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on one machine falls back to a temporary folder; a cluster has to name one.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="wardlens-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, for use when the caller gives no output location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    path = new_scratch_path(spark, prefix)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so later steps see the same rows even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike `checkpoint_df`, this gives Spark accurate size statistics.

    A lookup table then gets a broadcast join if it is below the broadcast threshold, and a shuffle join otherwise.
    Without statistics, an aggregate of a large table is estimated as large, so the other side is always shuffled.
    Iterative algorithms need this too: a checkpoint retains its size estimate, which each further join multiplies.
    """
    path = create_temp_dir(df.sparkSession, "step")
    df.write.parquet(path, "append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` so expensive per-row work uses all cores. Skip the shuffle if it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply `action` to each item concurrently and return the results keyed by item."""
    return dict(
        zip(
            items,
            run_concurrently(spark, *[partial(action, item) for item in items]),
            strict=True,
        )
    )


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column expression builder per SparkContext, since building an expression takes many JVM calls."""
    cached_build = cache(lambda _sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
