"""Deterministic k-means clustering, independent of the input's row order and partitioning."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
)

from wardlens.operators.statistics import has_variance_sql
from wardlens.runtime import checkpoint_df

MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000
MAX_ATTEMPTS = 20
CONVERGENCE_THRESHOLD = 0.99


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores, using the population standard deviation. Constant columns become 0."""
    df = checkpoint_df(df)
    moments = [
        expr(f"struct(avg({name}), stddev_pop({name}), {has_variance_sql(name)})")
        for name in columns
    ]
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if has_variance else lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                columns, df.agg(*moments).collect()[0], strict=True
            )
        }
    )


def cluster_points(
    df: DataFrame, key: str, features: Sequence[str], num_clusters: int, number_by: str
) -> DataFrame:
    """Add a k-means `cluster` column, with clusters numbered from 1 by ascending mean of `number_by`.

    No cluster is empty unless there are fewer distinct points than clusters, and at least 99% of the
    rows are assigned to their nearest centroid.
    """
    n_rows, n_distinct = df.agg(count("*"), count_distinct(*features)).collect()[0]
    k = min(num_clusters, n_distinct)
    if k < 2:
        return df.withColumn("cluster", lit(1).cast("bigint"))

    # Centroid initialization samples per partition and in row order, so make both depend only on the data.
    ordered = checkpoint_df(
        df.repartition(
            MIN_PARTITIONS + n_rows // ROWS_PER_PARTITION, key
        ).sortWithinPartitions(key)
    )
    points = ordered.withColumn("features", array_to_vector(array(*features)))
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=300,
            tol=0.01 / 10**attempt,
        )
        predictions = kmeans.fit(points).transform(points)
        centroids = (
            predictions.groupBy("prediction")
            .agg(*[avg(name).alias(name) for name in features])
            .collect()
        )
        centroids.sort(key=lambda centroid: (centroid[number_by], centroid.prediction))
        cluster = array_position(
            lit([centroid.prediction for centroid in centroids]), col("prediction")
        )
        labeled = predictions.select(*df.columns, cluster.alias("cluster"))
        if (
            len(centroids) == k
            and _count_converged_rows(labeled, features, centroids)
            >= CONVERGENCE_THRESHOLD * n_rows
        ):
            return labeled
    raise RuntimeError(
        f"K-means found no {k} settled clusters in {MAX_ATTEMPTS} attempts"
    )


def _count_converged_rows(
    df: DataFrame, features: Sequence[str], centroids: Sequence[Row]
) -> int:
    """Count the rows that are assigned to their nearest centroid, including ties."""
    distance_exprs = (
        " + ".join(f"pow({name} - ({row[name]}D), 2)" for name in features)
        for row in centroids
    )
    distances = df.withColumn("distances", expr(f"array({', '.join(distance_exprs)})"))
    return distances.filter(
        "distances[int(cluster) - 1] = array_min(distances)"
    ).count()
