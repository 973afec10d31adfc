"""Cluster cars by their time-of-day activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotravel.functions.clock import hour_of_day
from cotravel.operators.sightings import distinct
from cotravel.scratch import materialize_with_count

HOURS_PER_BAND = 4


def build_hour_profiles(sightings: DataFrame, min_sightings: int = 10) -> DataFrame:
    """Build each frequent car's ``profile``: the fraction of its sightings in each UTC hour band."""
    n_sightings = F.count("*")
    band_shares = (
        F.count_if(F.col("hour").between(start_hour, start_hour + HOURS_PER_BAND - 1))
        / n_sightings
        for start_hour in range(0, 24, HOURS_PER_BAND)
    )
    return (
        distinct(sightings)
        .withColumn("hour", hour_of_day("ts"))
        .groupBy("car_id")
        .agg(n_sightings.alias("n_sightings"), F.array(*band_shares).alias("profile"))
        .filter(F.col("n_sightings") >= min_sightings)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add each profile's zero-based k-means cluster index as ``cluster_no``."""
    profiles, n_cars = materialize_with_count(profiles)
    if n_cars == 0:
        return profiles.withColumn("cluster_no", F.lit(None).cast("long"))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    clustered = KMeans(k=n_clusters, seed=seed).fit(points).transform(points)
    return clustered.select(
        *profiles.columns, F.col("prediction").cast("long").alias("cluster_no")
    )
