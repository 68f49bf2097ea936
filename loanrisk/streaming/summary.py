"""Growth summary: per-minute totals of new loans, exposure and expected loss by PD band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def growth_summary(scored: DataFrame, window: str = "1 minute", watermark: str = "1 minute",
                   event_time: str = "event_timestamp") -> DataFrame:
    """Tumbling event-time windows x PD band; events without event time drop out.

    The watermark bounds lateness in update and append modes; in complete mode
    every late event still counts.
    """
    timed = scored.filter(F.col(event_time).isNotNull()).withWatermark(event_time, watermark)
    return (timed.groupBy(F.window(event_time, window), "pd_band")
            .agg(F.count(F.lit(1)).alias("new_loan_count"), F.avg("pd").alias("avg_pd"),
                 F.sum("ead").alias("total_ead"), F.sum("expected_loss").alias("total_expected_loss")))


def flatten_window(summary: DataFrame) -> DataFrame:
    """The window struct as plain window_start and window_end columns."""
    return summary.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "pd_band", "new_loan_count", "avg_pd", "total_ead", "total_expected_loss")


def cumulative_exposure(scored: DataFrame, event_time: str = "event_timestamp") -> DataFrame:
    """Running totals per PD band since the stream began (re-sent loans count again)."""
    return (scored.filter(F.col(event_time).isNotNull()).groupBy("pd_band")
            .agg(F.count(F.lit(1)).alias("new_loans"), F.sum("ead").alias("total_ead"),
                 F.sum("expected_loss").alias("total_expected_loss"),
                 F.max(event_time).alias("last_event_time")))


def first_arrivals(events: DataFrame) -> DataFrame:
    """Per loan id, the event with the lowest feed offset (re-sends dropped)."""
    keyed = events.filter(F.col("loan_id").isNotNull())
    return (keyed.groupBy("loan_id")
            .agg(F.min_by(F.struct("feed_offset", "event_timestamp", "arrived_at"), F.col("feed_offset")).alias("e"))
            .select("e.feed_offset", "loan_id", "e.event_timestamp", "e.arrived_at"))
