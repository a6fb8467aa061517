"""Segment members by their support usage with k-means clustering."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    lit,
    log,
    max_by,
    stddev_pop,
    struct,
)

from deskmetrics.functions.draws import DEFAULT_SEED
from deskmetrics.functions.measures import sla_met
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.operators.tickets import get_member_tickets
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog

FEATURES = ("log_tickets", "sla_share", "phone_share", "high_share")

Centroids = Sequence[Sequence[float]]


def compute_member_features(tickets: DataFrame) -> DataFrame:
    """Compute each member's ticket count and share of SLA-met, phone and high-priority tickets."""
    flags = {
        "sla_share": sla_met(),
        "phone_share": col("channel").eqNullSafe("Phone").cast("int"),
        "high_share": col("priority").eqNullSafe("High").cast("int"),
    }
    return (
        get_member_tickets(tickets, *(flag.alias(name) for name, flag in flags.items()))
        .groupBy("member_id")
        .agg(count("*").alias("tickets"), *(avg(name).alias(name) for name in flags))
        .withColumn("log_tickets", log("tickets"))
    )


def compute_scaling_stats(features_df: DataFrame) -> DataFrame:
    """Return one row with each feature's ``mean`` and standard deviation (``spread``)."""
    return features_df.agg(
        *(
            struct(avg(name).alias("mean"), stddev_pop(name).alias("spread")).alias(
                name
            )
            for name in FEATURES
        )
    )


def standardise_features(scaling_stats: Mapping[str, tuple[float, float]]) -> Column:
    """Return the features as an array of z-scores. Constant features are set to 0."""
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in scaling_stats.items()
        )
    )


def nearest_centre(centroids: Centroids) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def reseed_empty_segments(
    points: DataFrame, centroids: Centroids, segments: int
) -> Centroids:
    """Reseed empty clusters at the farthest points until ``segments`` clusters are non-empty."""
    while True:
        centroids = sorted(centroids)
        assignments = points.select("point", nearest_centre(centroids).alias("nearest"))
        non_empty_segments, farthest_point = assignments.agg(
            collect_set("nearest.segment"), max_by("point", "nearest.distance")
        ).first()
        if len(non_empty_segments) == segments:
            return centroids
        centroids = [
            *(centroids[segment] for segment in non_empty_segments),
            farthest_point,
        ]


def fit_centres(
    members: DataFrame, segments: int, restarts: int = 3, seed: int = DEFAULT_SEED
) -> Centroids:
    """Run k-means on ``point`` several times and return the best run's centroids, sorted.

    Most members have few tickets, so many have identical feature vectors. Points are deduplicated
    and weighted by member count before fitting.
    """
    points = materialize(members.groupBy("point").agg(count("*").alias("weight")))
    sample_rows = points.take(segments + 1)
    if len(sample_rows) <= segments:
        return sorted(row.point for row in sample_rows) or [[0.0] * len(FEATURES)]
    vectors = points.select(array_to_vector("point").alias("features"), "weight")
    models = [
        KMeans(k=segments, weightCol="weight", seed=seed + run, tol=0.01).fit(vectors)
        for run in range(restarts)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return reseed_empty_segments(
        points, [c.tolist() for c in best_model.clusterCenters()], segments
    )


def member_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster members into segments by ticket volume, channel, priority and SLA compliance.

    The saved centroids and scaling statistics are sufficient to assign new members to a segment.
    """
    folder = resolve_output_folder(spark, output_dir, "member_segments")
    features_df = materialize(
        compute_member_features(DeskCatalog(spark, data_dir).tickets)
    )
    scaling_stats = overwrite_table(
        compute_scaling_stats(features_df), folder, "segment_scaling"
    ).first()
    members = features_df.withColumn(
        "point", standardise_features(scaling_stats.asDict())
    )
    centroids = fit_centres(members, segments)
    centroids_df = create_literal_df(
        spark, list(enumerate(centroids)), "segment int, centre array<double>"
    )
    overwrite_table(centroids_df, folder, "segment_centres")
    assignments = members.withColumn("segment", nearest_centre(centroids)["segment"])
    return assignments.drop("log_tickets", "point")
