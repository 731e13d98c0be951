"""Patient segmentation by attendance pattern, for planning targeted follow-up."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    lag,
    lit,
    stddev_pop,
    struct,
)

from careledger.cohorts.pickups import pickup_days, pickup_window
from careledger.functions.dates import DateLike, day
from careledger.scope import REGISTER_END, REGISTER_START
from careledger.sources.database import Source, open_database
from careledger.sources.parallel import run_concurrently
from careledger.sources.scratch import materialize

PICKUP_GAP_FEATURES = ("mean_gap", "sd_gap", "long_gap_share")
MIN_PICKUP_DAYS = 4
LONG_GAP_DAYS = 100

# k-means converges to a local optimum, so run this many initializations and keep the lowest-cost model.
_N_INITS = 3


def attendance_segments(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
    segments: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster patients with k-means on their standardized :func:`pickup_rhythms` features.

    Segments are numbered from 0 by ascending mean gap, so the most frequent visitors come first.
    """
    gap_stats = materialize(pickup_rhythms(spark, source, start, end))
    moments = gap_stats.agg(
        *(
            struct(avg(name), stddev_pop(name)).alias(name)
            for name in PICKUP_GAP_FEATURES
        )
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in moments.asDict().items()
        if stddev
    ]
    if not scaled_cols:
        return gap_stats.withColumn("segment", lit(0))

    features_df = gap_stats.withColumn("features", array_to_vector(array(*scaled_cols)))
    estimators = [
        KMeans(k=segments, seed=seed + i, maxIter=100, tol=1e-3, solver="row")
        for i in range(_N_INITS)
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    clusters_by_mean_gap = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = (
        array_position(lit(clusters_by_mean_gap), col("prediction")).cast("int") - 1
    )
    return best_model.transform(features_df).select(
        *gap_stats.columns, segment.alias("segment")
    )


def pickup_rhythms(
    spark: SparkSession,
    source: Source,
    start: DateLike = REGISTER_START,
    end: DateLike = REGISTER_END,
) -> DataFrame:
    """Compute the mean and standard deviation of each patient's pickup gaps, and the fraction of long gaps.

    Only patients with at least four pickup days in the period are included.
    """
    pickups = pickup_days(open_database(spark, source), end).filter(
        col("pickup_day") >= day(start)
    )
    gap = col("gap")
    return (
        pickups.withColumn(
            "gap", datediff("pickup_day", lag("pickup_day").over(pickup_window()))
        )
        .groupBy("patient_id")
        .agg(
            count("*").alias("n_days"),
            avg(gap).alias("mean_gap"),
            stddev_pop(gap).alias("sd_gap"),
            avg((gap > LONG_GAP_DAYS).cast("int")).alias("long_gap_share"),
        )
        .filter(col("n_days") >= MIN_PICKUP_DAYS)
        .drop("n_days")
    )
