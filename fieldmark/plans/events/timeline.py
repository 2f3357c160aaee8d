"""The nest milestone and weight-crossing operators applied to a generic event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmark.operators.timeline import attach_anchor, first_after, first_crossing


def event_milestones(events: DataFrame, anchor_type: str = "view") -> DataFrame:
    """Per user and event type: first and last time, count, and the first time of
    that type strictly after the user's last ``anchor_type`` event."""
    anchored = attach_anchor(events, ["user_id"], "ts", F.col("event_type") == anchor_type)
    return anchored.groupBy("user_id", "event_type").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_events"),
        first_after("ts").alias("first_after_last_view"),
    )


def event_first_crossing(events: DataFrame, threshold: float = 195.0) -> DataFrame:
    """Per user: whether value reached ``threshold``, on which calendar day first,
    the value of that day's first event (smallest event_id, then smallest value), and the peak."""
    return first_crossing(
        events,
        ["user_id"],
        day=F.to_date("ts"),
        value="value",
        order="event_id",
        threshold=threshold,
        reached="reached",
        first_day="first_day",
        value_at="value_at_crossing",
        peak="max_value",
        unique=False,
    )
