"""Precision and recall of the detection rules against operator-labelled incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lower, try_divide, when

from fleetsight.functions.clock import MINUTE
from fleetsight.functions.signals import contains_crash_keyword, all_not_null
from fleetsight.operators.frames import join_summaries, create_literal_df, union_by_name
from fleetsight.operators.temporal import flag_nearby_events
from fleetsight.reports.health import find_spike_times
from fleetsight.reports.security import find_bursts
from fleetsight.sources.workspace import materialize

BRUTE_FORCE, SPIKE, CRASH = KINDS = ("brute_force", "spike", "crash")

_MATCH_KEY = ("kind", "server_id", "subject")


def run_detection_rules(
    security_logs: DataFrame, metrics: DataFrame, production_logs: DataFrame
) -> DataFrame:
    """Return distinct detections from all three rules: `kind`, `server_id`, `subject`, `time`."""
    crashes = (
        production_logs.filter(
            contains_crash_keyword() & all_not_null("log_id", "prod_timestamp")
        )
        .select("server_id", "log_id", "prod_timestamp")
        .distinct()
    )
    session_id = col("log_id")
    return union_by_name(
        [
            _select_findings(
                find_bursts(security_logs),
                lit(BRUTE_FORCE),
                col("client_ip"),
                "first_attempt",
            ),
            _select_findings(
                find_spike_times(metrics), lit(SPIKE), session_id, "metric_timestamp"
            ),
            _select_findings(crashes, lit(CRASH), session_id, "prod_timestamp"),
        ]
    )


def build_incident_labels(incidents: DataFrame) -> DataFrame:
    """Return one label per distinct incident, with the same schema as `run_detection_rules`."""
    session_id = col("log_id").cast("string")
    subject = when(col("kind") == BRUTE_FORCE, lower("client_ip")).otherwise(session_id)
    return _select_findings(incidents.distinct(), col("kind"), subject, "incident_at")


def score_detections(
    detections: DataFrame,
    labels: DataFrame,
    kinds: Sequence[str] = KINDS,
    tolerance_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Compute recall and precision for each of `kinds`, or null if the denominator is zero.

    A label matches a detection if they have the same kind, server and subject, and their
    timestamps are at most `tolerance_seconds` apart.
    """
    detections = materialize(detections)

    def count_matches(
        df: DataFrame, other_df: DataFrame, total_col: str, matched_col: str
    ) -> DataFrame:
        return (
            flag_nearby_events(
                df, other_df, _MATCH_KEY, "time", tolerance_seconds, "is_matched"
            )
            .groupBy("kind")
            .agg(count("*").alias(total_col), count_if("is_matched").alias(matched_col))
        )

    match_counts = join_summaries(
        create_literal_df(labels.sparkSession, [(kind,) for kind in kinds], "kind"),
        ["kind"],
        count_matches(labels, detections, "label_count", "matched_labels"),
        count_matches(detections, labels, "detection_count", "matched_detections"),
    )
    return match_counts.fillna(0).withColumns(
        {
            "recall": try_divide("matched_labels", "label_count"),
            "precision": try_divide("matched_detections", "detection_count"),
        }
    )


def _select_findings(
    df: DataFrame, kind: Column, subject: Column, time_col: str
) -> DataFrame:
    return df.select(kind, "server_id", subject.cast("string"), time_col).toDF(
        *_MATCH_KEY, "time"
    )
