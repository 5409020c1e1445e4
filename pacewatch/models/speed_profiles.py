"""Sorting plates into profiles by how fast they drive and how often they speed, with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, hypot, lit, struct

from pacewatch.functions.speed import is_speeding
from pacewatch.models.readings import compute_speed_ratios
from pacewatch.sources.scratch import checkpoint_reliably

MIN_READINGS = 5
PLATES_PER_TASK = 250_000
SEED = 0

Point = tuple[float, float]


def learn_speed_profiles(
    sightings: DataFrame, cameras: DataFrame, count: int = 3
) -> DataFrame:
    """Each well-observed plate with its nearest centre; profiles are numbered from the slowest."""
    plates = checkpoint_reliably(
        compute_speed_ratios(sightings, cameras)
        .groupBy("car_plate")
        .agg(
            F.count("*").alias("reading_count"),
            avg("ratio").alias("mean_ratio"),
            avg(is_speeding("speed_reading", "speed_limit").cast("int")).alias(
                "speeding_share"
            ),
        )
        .filter(col("reading_count") >= MIN_READINGS)
    )
    assigned = plates.withColumn(
        "nearest", _nearest_centroid(_fit_centroids(plates, count))
    )
    return assigned.select(*plates.columns, "nearest.*").drop("distance")


def _fit_centroids(plates: DataFrame, count: int) -> list[Point]:
    total = plates.count()
    if total == 0:
        return [(0.0, 0.0)]
    # The seeded start of k-means repeats only if the rows lie the same way on any cluster.
    points = (
        plates.repartition(math.ceil(total / PLATES_PER_TASK), "car_plate")
        .sortWithinPartitions("car_plate")
        .select(
            array_to_vector(array("mean_ratio", "speeding_share")).alias("features")
        )
    )
    model = KMeans(k=count, seed=SEED, maxIter=100, tol=1e-3).fit(
        checkpoint_reliably(points)
    )
    # The last digits depend on the order in which the tasks' sums were added.
    return sorted(
        {tuple(centre.round(9).tolist()) for centre in model.clusterCenters()}
    )


def _nearest_centroid(centres: list[Point]) -> Column:
    options = [
        struct(
            hypot(col("mean_ratio") - ratio, col("speeding_share") - share).alias(
                "distance"
            ),
            lit(number).alias("profile"),
            lit(ratio).alias("centre_ratio"),
            lit(share).alias("centre_share"),
        )
        for number, (ratio, share) in enumerate(centres, start=1)
    ]
    return array_min(array(*options))
