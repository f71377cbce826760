"""Market types: blocks clustered by their yearly value growth."""

from functools import partial
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from rentyield.functions.expressions import array_expr, clamp, aliased_columns
from rentyield.operators.lookup import join_lookup
from rentyield.plans.block_values import block_series
from rentyield.session import run_concurrently
from rentyield.sources.store import publish
from rentyield.sources.workspace import job_folder, materialize

# Yearly log changes are clamped to this magnitude so that a data error does not form its own cluster.
MAX_YEARLY_CHANGE = 0.3
NUM_RESTARTS = 4


def cluster_value_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster the blocks that have a value every June by their June-to-June growth, using k-means.

    Returns each block's cluster and its distance from the centroid. Writes the centroids and cluster
    sizes to ``cluster_centres``.
    """
    series = block_series(spark, data_dir)
    june_values = [
        f"history[{step}]"
        for step, month in enumerate(series.months)
        if month.endswith("-06")
    ]
    if len(june_values) < 2:
        raise ValueError("market types need block values for at least two Junes")
    log_changes = [
        clamp(f"ln({later}) - ln({earlier})", -MAX_YEARLY_CHANGE, MAX_YEARLY_CHANGE)
        for earlier, later in pairwise(june_values)
    ]
    complete = series.frame.where(" AND ".join(f"{value} > 0" for value in june_values))
    clustered = _assign_clusters(
        materialize(
            complete.selectExpr("block_id", f"{array_expr(log_changes)} AS shape")
        ),
        clusters,
    )

    centroid_expr = array_expr(
        f"avg(shape[{year}])" for year in range(len(log_changes))
    )
    centroids = clustered.groupBy("cluster_no").agg(
        *aliased_columns(blocks="count(*)", centre=centroid_expr)
    )
    folder = job_folder(spark, output_dir, "cluster_value_trends")
    squared_distance = " + ".join(
        f"pow(shape[{year}] - centre[{year}], 2)" for year in range(len(log_changes))
    )
    with_centroids = join_lookup(
        clustered, publish(centroids, f"{folder}/cluster_centres"), ["cluster_no"]
    )
    return with_centroids.selectExpr(
        "block_id", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def _assign_clusters(trends: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_no`` from the best of several restarts, since k-means can converge to a poor local optimum."""
    if trends.isEmpty():
        return trends.selectExpr("*", "0 AS cluster_no")
    trends = trends.withColumn("features", array_to_vector("shape"))
    estimators = [
        KMeans(
            predictionCol="cluster_no",
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            seed=seed,
        )
        for seed in range(NUM_RESTARTS)
    ]
    models = run_concurrently(
        trends.sparkSession,
        *(partial(estimator.fit, trends) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(trends)
