"""Cluster zones by their hourly pickup profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, row_number, when

from starmart.errors import ConvergenceError
from starmart.functions.values import all_not_null
from starmart.schema import PICKUP
from starmart.storage import checkpoint_frame

_MIN_RESTARTS = 3


def cluster_hourly_profiles(
    trips: DataFrame,
    num_clusters: int = 4,
    least_trips: int = 20,
    most_starts: int = 12,
) -> DataFrame:
    """Run k-means on the 24 hourly pickup shares of zones with at least ``least_trips`` trips.

    ``cluster_no`` is zero-based and ordered by each cluster's lowest zone ID. Raises
    ``ConvergenceError`` if all ``most_starts`` random initializations leave a cluster empty.
    """
    hour = col("hour")
    shares = array(
        *(
            F.sum(when(hour == n, col("count")).otherwise(0)) / F.sum("count")
            for n in range(24)
        )
    )
    profiles = checkpoint_frame(
        trips.where(all_not_null("PULocationID", PICKUP))
        .groupBy("PULocationID", F.hour(PICKUP).alias("hour"))
        .count()
        .groupBy("PULocationID")
        .agg(F.sum("count").alias("trip_count"), shares.alias("shares"))
        .where(col("trip_count") >= least_trips)
        .withColumn("features", array_to_vector(col("shares")))
    )
    num_clusters = min(num_clusters, profiles.select("shares").distinct().count())
    if num_clusters < 2:
        return profiles.select("PULocationID", "trip_count", lit(0).alias("cluster_no"))

    assignments = _fit_best_kmeans(profiles, num_clusters, most_starts).transform(
        profiles
    )
    cluster_ids = (
        assignments.groupBy("prediction")
        .agg(F.min("PULocationID").alias("lowest_id"))
        .withColumn("cluster_no", row_number().over(Window.orderBy("lowest_id")) - 1)
    )
    return assignments.join(cluster_ids, "prediction").select(
        "PULocationID", "trip_count", "cluster_no"
    )


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, most_starts: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters."""
    valid_models = []
    for seed in range(most_starts):
        model = KMeans(k=num_clusters, seed=seed, maxIter=500, tol=1e-12).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            valid_models.append(model)
        if valid_models and seed + 1 >= _MIN_RESTARTS:
            break
    if not valid_models:
        raise ConvergenceError(
            f"None of {most_starts} starts filled all {num_clusters} clusters"
        )
    return min(valid_models, key=lambda model: model.summary.trainingCost)
