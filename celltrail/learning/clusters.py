"""Cluster commits by the columns they change to identify a table's types of writers.

Most commits have one of a few change profiles, such as "only grades". K-means therefore runs on the
distinct profiles, weighted by commit count, and the best of several restarts is kept.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, ceil, col, count, count_if, lit

from celltrail.feed import VERSION
from celltrail.functions.cells import differs
from celltrail.functions.columns import quote_identifiers
from celltrail.operators.pairs import get_cells
from celltrail.operators.skew import repeat_rows
from celltrail.parallel import map_in_parallel
from celltrail.scratch import materialize

KMEANS_RESTARTS = 8


def cluster_commits(
    updates_df: DataFrame, columns: Sequence[str], clusters: int, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster`` to each version in the output of ``get_unambiguous_updates``.

    Each ``<column>_share`` is the fraction of the version's updates that change that column.
    Commits are assigned to the nearest centroid, so equal shares always give the same cluster.
    """
    cells = get_cells(updates_df, columns)
    shares = [
        (count_if(differs(cell)) / count("*")).alias(f"{cell.name}_share")
        for cell in cells
    ]
    commits_df = materialize(
        updates_df.groupBy(col(VERSION).alias("version")).agg(*shares)
    )
    if clusters == 1 or commits_df.isEmpty():
        return commits_df.withColumn("cluster", lit(0))
    profile = array(*quote_identifiers(commits_df.columns[1:]))
    points_df = materialize(
        _weighted_points(commits_df.select(profile.alias("profile")))
    )

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed + restart, weightCol="weight", predictionCol="cluster"
        ).fit(points_df)

    best_model = min(
        map_in_parallel(updates_df.sparkSession, fit_kmeans, range(KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(
        commits_df.withColumn("features", array_to_vector(profile))
    ).drop("features")


def _weighted_points(commits_df: DataFrame) -> DataFrame:
    """Return the distinct profiles as ``features``, with their commit counts as ``weight``.

    MLlib ignores weights when choosing initial centroids and would waste them on rare profiles. Profiles
    above the mean weight are therefore split into equally weighted points, at most doubling the point count.
    """
    profiles_df = materialize(commits_df.groupBy("profile").count())
    num_splits = ceil(col("count") / profiles_df.agg(avg("count")).first()[0])
    split_df = repeat_rows(
        profiles_df.withColumns(
            {"weight": col("count") / num_splits, "pieces": num_splits}
        ),
        "pieces",
    )
    return (
        split_df.hint("rebalance")
        .sortWithinPartitions("profile")
        .select(array_to_vector(col("profile")).alias("features"), "weight")
    )
