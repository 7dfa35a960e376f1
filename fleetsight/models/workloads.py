"""Unsupervised workload models: session clustering and metric anomaly detection."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from fleetsight.functions.signals import all_of, all_not_null
from fleetsight.operators.validation import are_in_range
from fleetsight.sources.workspace import materialize, stage
from fleetsight.tables import CPU, DISK, MEMORY, METRICS, SESSION_KEY, TEMPERATURE

_LOAD_FEATURES = {"avg_cpu": CPU, "avg_memory": MEMORY, "avg_disk": DISK}

# A standard deviation this small relative to the mean is rounding error on a constant feature.
_SPREAD_EPSILON = 1e-12


def cluster_session_loads(
    metrics: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster sessions with k-means on their standardised mean CPU, memory and disk usage."""
    sessions = materialize(
        metrics.filter(
            all_not_null("log_id") & are_in_range(METRICS, *_LOAD_FEATURES.values())
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                avg(col(metric).cast("double")).alias(name)
                for name, metric in _LOAD_FEATURES.items()
            )
        )
    )
    feature_stats = sessions.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in _LOAD_FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in feature_stats.asDict().items()
        if stddev and stddev > _SPREAD_EPSILON * mean
    ]
    if not scaled_features:
        return sessions.withColumn("cluster_id", lit(0))
    features_df = sessions.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def score_metric_anomalies(
    metrics: DataFrame, min_readings: int = 30, min_determinant: float = 1e-6
) -> DataFrame:
    """Score readings by Mahalanobis distance from their server's mean CPU, temperature and memory.

    The score is high for combinations that are unusual on that server, such as high temperature at
    low load. It is null if the server has too few readings, or constant or collinear metrics.
    """
    metric_columns = (CPU, TEMPERATURE, MEMORY)
    readings = metrics.filter(are_in_range(METRICS, *metric_columns)).withColumns(
        {metric: col(metric).cast("double") for metric in metric_columns}
    )
    # Cyclic rotations pair each metric with the other two, matching the terms of a 3 x 3 inverse.
    rotations = [metric_columns[shift:] + metric_columns[:shift] for shift in range(3)]
    server_stats = readings.groupBy("server_id").agg(
        count("*").alias("readings"),
        all_of(F.min(metric) < F.max(metric) for metric in metric_columns).alias(
            "all_vary"
        ),
        *(
            struct(
                avg(metric).alias("mean"),
                stddev_pop(metric).alias("spread"),
                try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)).alias(
                    "others"
                ),
            ).alias(f"{metric}_profile")
            for metric, a, b in rotations
        ),
    )

    def z_score(metric: str) -> Column:
        profile = col(f"{metric}_profile")
        return try_divide(col(metric) - profile["mean"], profile["spread"])

    def corr(excluded_metric: str) -> Column:
        """Return the correlation between the two metrics other than `excluded_metric`."""
        return col(f"{excluded_metric}_profile")["others"]

    determinant = (
        1
        + 2 * corr(CPU) * corr(TEMPERATURE) * corr(MEMORY)
        - sum(corr(m) * corr(m) for m in metric_columns)
    )
    adjugate_form = sum(
        z_score(m) * z_score(m) * (1 - corr(m) * corr(m))
        + 2 * z_score(a) * z_score(b) * (corr(a) * corr(b) - corr(m))
        for m, a, b in rotations
    )
    has_valid_baseline = (
        (col("readings") >= min_readings)
        & col("all_vary")
        & (determinant >= min_determinant)
    )
    distance = sqrt(greatest(try_divide(adjugate_form, determinant), lit(0.0)))
    return readings.join(stage(server_stats), "server_id").select(
        "server_id",
        "metric_id",
        "metric_timestamp",
        when(has_valid_baseline, distance).alias("anomaly_score"),
    )
