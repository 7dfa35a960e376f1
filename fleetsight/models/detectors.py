"""Supervised incident detectors. Each trains on data before a cutoff and scores the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    regr_slope,
    sequence,
    tanh,
)

from fleetsight.functions.clock import (
    MINUTE,
    timestamp_literal,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from fleetsight.functions.signals import (
    normalized_client_ip,
    is_flagged,
    is_login_endpoint,
    all_not_null,
)
from fleetsight.models.classifier import fit_and_score, signed_log
from fleetsight.operators.frames import aggregate_after_join
from fleetsight.operators.temporal import flag_nearby_events
from fleetsight.operators.validation import nullify_out_of_range
from fleetsight.reports.scoring import BRUTE_FORCE, CRASH, SPIKE
from fleetsight.reports.security import CLIENT_KEY
from fleetsight.sources.workspace import stage
from fleetsight.tables import CPU, MEMORY, METRICS, SESSION_KEY, TEMPERATURE

# Assumed duration of a labelled attack, and the window on each side of a labelled spike.
_ATTACK_WINDOW_MINUTES = 10
_SPIKE_WINDOW_SECONDS = 5 * MINUTE

# Size of a significant change in each metric, in CPU percentage points, MB and degrees.
_METRIC_SCALES = {CPU: 10, MEMORY: 50_000, TEMPERATURE: 5}


def learn_brute_force(
    security_logs: DataFrame, incidents: DataFrame, train_before: datetime
) -> DataFrame:
    """Score security events for brute-force activity per server, client IP and minute.

    Features count events by type in the current minute and over trailing windows, which exposes
    low-rate attacks. There is no lookahead, so the model can score live traffic.
    """
    event_conditions = {
        "events": lit(True),
        "flagged": is_flagged(),
        "blocked": is_flagged(["Blocked"]),
        "sign_ins": is_login_endpoint(),
        "attempts": is_flagged() & is_login_endpoint(),
    }
    minute_counts = (
        security_logs.filter(all_not_null("client_ip", "sec_timestamp"))
        .groupBy(
            "server_id",
            normalized_client_ip(),
            time_bucket("sec_timestamp", MINUTE).alias("minute"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in event_conditions.items()
            )
        )
    )
    client_window = Window.partitionBy(*CLIENT_KEY).orderBy("minute")
    features = []
    for lookback_minutes in (0, _ATTACK_WINDOW_MINUTES, 60):
        trailing_window = client_window.rangeBetween(-lookback_minutes, 0)
        features += [
            log1p(F.sum(name).over(trailing_window)) for name in event_conditions
        ]
        features += [
            F.sum("flagged").over(trailing_window)
            / F.sum("events").over(trailing_window)
        ]
        features += [log1p(count_if(col("flagged") > 0).over(trailing_window))]

    attack_start = time_bucket("incident_at", MINUTE)
    attack_minutes = incidents.filter(col("kind") == BRUTE_FORCE).select(
        "server_id",
        normalized_client_ip(),
        explode(sequence(attack_start, attack_start + _ATTACK_WINDOW_MINUTES)).alias(
            "minute"
        ),
    )
    labelled_df = _add_label(minute_counts, attack_minutes, "is_attack").withColumn(
        "minute_start", time_bucket_start("minute", MINUTE)
    )
    is_training = col("minute_start") < timestamp_literal(train_before)
    return fit_and_score(
        labelled_df, [*CLIENT_KEY, "minute_start"], features, "is_attack", is_training
    )


def learn_spike_readings(
    metrics: DataFrame, incidents: DataFrame, train_before: datetime
) -> DataFrame:
    """Score each reading timestamp for a true spike, splitting training and scoring by session.

    A spike exceeds both the preceding and the following minimum. Gradual growth exceeds only the
    preceding one, and noise raises a single reading but not its neighbours.
    """
    readings = stage(
        _clean_and_scale_readings(metrics)
        .groupBy(*SESSION_KEY, "metric_timestamp")
        .agg(*(F.max(metric).alias(metric) for metric in _METRIC_SCALES))
        .withColumn("minute", time_bucket("metric_timestamp", MINUTE))
    )
    # Aggregate per minute first, so a session's duration bounds the size of its window partition.
    minute_stats = readings.groupBy(*SESSION_KEY, "minute").agg(
        F.min("metric_timestamp").alias("earliest"),
        *(F.max(metric).alias(metric) for metric in _METRIC_SCALES),
    )
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("minute")
    centred_window = session_window.rangeBetween(-3, 3)
    window_columns = {
        "first_reading": F.min("earliest").over(session_window),
        "minutes_read_nearby": count("*").over(centred_window),
    }
    features = [log("minutes_read_nearby")]
    for metric in _METRIC_SCALES:
        before, after, nearby = (
            f"{metric}_{suffix}" for suffix in ("before", "after", "nearby")
        )
        window_columns[before] = F.min(metric).over(
            session_window.rangeBetween(-30, -1)
        )
        window_columns[after] = F.min(metric).over(session_window.rangeBetween(1, 30))
        window_columns[nearby] = avg(metric).over(centred_window)
        features += [
            signed_log(level - baseline)
            for level in (coalesce(metric, nearby), col(nearby))
            for baseline in (greatest(before, after), least(before, after))
        ]

    spikes = incidents.filter(col("kind") == SPIKE).select(
        *SESSION_KEY, col("incident_at").alias("metric_timestamp")
    )
    labelled_df = flag_nearby_events(
        readings.join(
            minute_stats.withColumns(window_columns).drop(*_METRIC_SCALES),
            [*SESSION_KEY, "minute"],
        ),
        spikes,
        SESSION_KEY,
        "metric_timestamp",
        _SPIKE_WINDOW_SECONDS,
        "is_spike",
        ends_included=False,
    )
    is_training = col("first_reading") < timestamp_literal(train_before)
    return fit_and_score(
        labelled_df,
        [*SESSION_KEY, "metric_timestamp"],
        features,
        "is_spike",
        is_training,
    )


def learn_crash_risk(
    metrics: DataFrame,
    incidents: DataFrame,
    train_before: datetime,
    observe_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Score each session's crash risk from the means and trends of its early readings."""
    readings = _clean_and_scale_readings(metrics)
    session_starts = readings.groupBy(*SESSION_KEY).agg(
        F.min("metric_timestamp").alias("first_reading")
    )
    early_readings = (
        readings.join(stage(session_starts), list(SESSION_KEY))
        .withColumn("elapsed", seconds_between("first_reading", "metric_timestamp"))
        .filter(col("elapsed") <= observe_seconds)
    )
    means = [avg(metric).alias(metric) for metric in _METRIC_SCALES]
    trends = [
        (regr_slope(metric, "elapsed") * observe_seconds).alias(f"{metric}_change")
        for metric in _METRIC_SCALES
    ]
    session_stats = aggregate_after_join(
        early_readings, [*SESSION_KEY, "first_reading"], *means, *trends
    )
    features = [signed_log(col(metric)) for metric in _METRIC_SCALES]
    features += [tanh(f"{metric}_change") for metric in _METRIC_SCALES]
    # Memory growth under a flat CPU load indicates a memory leak.
    memory_growth = tanh(4 * greatest(f"{MEMORY}_change", lit(0)))
    features += [memory_growth, memory_growth / (1 + F.abs(f"{CPU}_change"))]

    crashes = incidents.filter(col("kind") == CRASH).select(*SESSION_KEY)
    return fit_and_score(
        _add_label(session_stats, crashes, "crashed"),
        [*SESSION_KEY, "first_reading"],
        features,
        "crashed",
        is_training=col("first_reading") < timestamp_literal(train_before),
    )


def _clean_and_scale_readings(metrics: DataFrame) -> DataFrame:
    """Scale readings by `_METRIC_SCALES`, replacing out-of-range sensor values with null."""
    scaled_columns: dict[str, Column] = {
        metric: col(metric).cast("double") / scale
        for metric, scale in _METRIC_SCALES.items()
    }
    non_null_df = metrics.filter(all_not_null("log_id", "metric_timestamp"))
    return nullify_out_of_range(non_null_df, METRICS).withColumns(scaled_columns)


def _add_label(df: DataFrame, positives: DataFrame, label_column: str) -> DataFrame:
    labels = positives.distinct().withColumn(label_column, lit(True))
    return df.join(labels, positives.columns, "left").fillna({label_column: False})
