"""Multi-touch attribution of revenue and conversions to web channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null, ratio, total
from tallyhouse.functions.times import DAY, add_seconds
from tallyhouse.marts.revenue_fact import dated_revenue, read_measured_payments
from tallyhouse.operators.absorbing import solve_absorbing_chain
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.operators.running import next_row, running_sum, with_running_aggregates
from tallyhouse.staging.activity import read_web_events
from tallyhouse.staging.contacts import OTHER_CHANNEL
from tallyhouse.storage.scratch import materialize

UNATTRIBUTED = "unattributed"

# Tie-break order for timeline rows with the same timestamp. It makes both ends of the lookback window inclusive.
_OPENS, _TOUCH, _CLOSES = 0, 1, 2


def get_session_touches(events: DataFrame) -> DataFrame:
    """Return one touch per session with a known customer, using the timestamp and channel of its first event."""
    channel = F.coalesce("channel", F.lit(OTHER_CHANNEL)).alias("channel")
    signed_in_event = F.when(
        F.isnotnull("customer_id"), F.struct("event_at", "event_id", "customer_id")
    )
    sessions = (
        events.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(
            F.min(F.struct("event_at", "event_id", channel)).alias("touch"),
            F.min(signed_in_event).alias("signed_in"),
        )
    )
    return sessions.filter("signed_in IS NOT NULL").select(
        "signed_in.customer_id", "touch"
    )


def attribute_payments(
    payments: DataFrame, touches: DataFrame, window_days: int
) -> DataFrame:
    """Compute first-touch, last-touch and linear revenue attribution per channel with a ``window_days`` lookback.

    This avoids joining payments to touches, since a high-volume customer has many rows on both sides. One scan of
    each customer's timeline indexes the touches and maps every lookback window to an index range. A payment's share
    is added at the range's first touch and subtracted after its last, so a running sum gives each touch its credit.
    """
    touch_totals = _aggregate_by_touch(
        _build_touch_ranges(dated_revenue(payments), touches, window_days)
    )
    aggs = {
        "carried": running_sum(F.expr("starting - stopping")),
        "open": running_sum(F.expr("started - stopped")),
    }
    # The running sums exclude ranges that end at the current touch. Add them back, as range ends are inclusive.
    return (
        with_running_aggregates(touch_totals, ["customer_id"], ["number"], aggs)
        .filter("open + stopped > 0")
        .groupBy("channel")
        .agg(
            total("as_first").alias("first_touch_revenue"),
            total("as_last").alias("last_touch_revenue"),
            F.sum(F.expr("carried + stopping")).cast("double").alias("linear_revenue"),
        )
    )


def _aggregate_by_touch(ranges: DataFrame) -> DataFrame:
    """Return each touch's channel and the net revenue, count and linear share of ranges starting and ending there."""
    # Use decimal shares so that adding and later subtracting a share cancels exactly.
    endpoints = ranges.selectExpr(
        "customer_id",
        "touch",
        "net",
        "CAST(net / (last - first + 1) AS decimal(38,16)) AS share",
        "stack(2, first, true, last, false) AS (number, is_start)",
    )
    is_start = F.isnull("touch") & F.col("is_start")
    is_end = F.isnull("touch") & ~F.col("is_start")
    return endpoints.groupBy("customer_id", "number").agg(
        F.coalesce(F.max("touch.channel"), F.lit(UNATTRIBUTED)).alias("channel"),
        total("net", is_start).alias("as_first"),
        total("net", is_end).alias("as_last"),
        F.count_if(is_start).alias("started"),
        F.count_if(is_end).alias("stopped"),
        zero_if_null(F.sum(F.when(is_start, F.col("share")))).alias("starting"),
        zero_if_null(F.sum(F.when(is_end, F.col("share")))).alias("stopping"),
    )


def _build_touch_ranges(
    payments: DataFrame, touches: DataFrame, window_days: int
) -> DataFrame:
    """Return each ``touch`` with its index, plus the payments' ``net`` revenue per index range ``first`` to ``last``.

    Payments with no touch in their lookback window are grouped under a null customer at index 0, with no channel.
    """
    guest_payments = payments.filter("customer_id IS NULL").selectExpr(
        "net_revenue AS net"
    )
    payments = payments.filter("customer_id IS NOT NULL")
    window_bounds = payments.withColumn(
        "opens_at", add_seconds("created_at", -window_days * DAY)
    ).selectExpr(
        "payment_id",
        "customer_id",
        f"stack(2, opens_at, {_OPENS}, NULL, created_at, {_CLOSES}, net_revenue) AS (at, edge, net)",
    )
    touch_events = touches.withColumns(
        {"at": F.col("touch.event_at"), "edge": F.lit(_TOUCH)}
    )
    timeline = window_bounds.unionByName(touch_events, allowMissingColumns=True)
    aggs = {"seen": running_sum(F.isnotnull("touch").cast("long"))}
    ranges = (
        with_running_aggregates(
            timeline,
            ["customer_id"],
            ["at", "edge", "touch.event_id", "payment_id"],
            aggs,
        )
        .groupBy("customer_id", "payment_id", "touch")
        .agg(
            F.max("net").alias("net"),
            F.min("seen").alias("first"),
            F.max("seen").alias("last"),
        )
        .withColumn("first", F.expr("if(touch IS NULL, first + 1, first)"))
    )
    has_touches = F.col("first") <= F.col("last")
    index_bounds = (
        F.when(has_touches, F.col(name)).otherwise(0).alias(name)
        for name in ("first", "last")
    )
    customer_id = F.when(has_touches, F.col("customer_id")).alias("customer_id")
    ranges = ranges.unionByName(guest_payments, allowMissingColumns=True)
    return ranges.groupBy(customer_id, *index_bounds, "touch").agg(
        total("net").alias("net")
    )


def build_journey_steps(events: DataFrame) -> DataFrame:
    """Return each visitor's session starts before any purchase, with ``next_channel`` and a conversion flag."""
    visitor_events = events.filter("visitor_id IS NOT NULL").withColumn(
        "place", F.struct("event_at", "event_id")
    )
    purchases = (
        visitor_events.filter("event_name = 'purchase'")
        .groupBy("visitor_id")
        .agg(F.min("place").alias("purchase"))
    )
    session_starts = lookup_join(
        visitor_events.filter("event_name = 'session_start'"), purchases, "visitor_id"
    )
    steps = session_starts.filter("purchase IS NULL OR place < purchase").select(
        "visitor_id",
        "event_at",
        "event_id",
        F.coalesce("channel", F.lit(OTHER_CHANNEL)).alias("channel"),
        F.isnotnull("purchase").alias("converts"),
    )
    order_by = ["event_at", "event_id"]
    steps_with_next = with_running_aggregates(
        steps, ["visitor_id"], order_by, {"next": next_row(order_by, "channel")}
    )
    return steps_with_next.select(
        "visitor_id", "channel", F.col("next.channel").alias("next_channel"), "converts"
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Model journeys as a first-order Markov chain and compute each channel's removal effect.

    Lost conversions are the journeys that reach a channel times the conversion probability from that channel. The
    model's visit counts match the data, so that journey count is the channel's steps divided by its visits per journey.
    """
    steps = build_journey_steps(events)
    conversion_count = F.count_if(F.isnull("next_channel") & F.col("converts")).alias(
        "won"
    )
    transitions = steps.groupBy(
        F.col("channel").alias("state"), F.col("next_channel").alias("next_state")
    )
    transitions = materialize(
        transitions.agg(F.count("*").alias("count"), conversion_count)
    )
    journeys, conversions = transitions.selectExpr(
        "sum(if(next_state IS NULL, count, 0))", "sum(won)"
    ).first()
    journey_count = F.count_distinct("visitor_id").alias("journeys")
    channels = steps.groupBy("channel").agg(journey_count, F.count("*").alias("steps"))
    channel_stats = channels.join(
        solve_absorbing_chain(transitions).withColumnRenamed("state", "channel"),
        "channel",
    )
    losses = materialize(
        channel_stats.selectExpr("channel", "journeys", "steps / visits * wins AS lost")
    )
    return losses.select(
        "channel",
        "journeys",
        ratio(F.lit(conversions), F.lit(journeys)).alias("base_probability"),
        zero_if_null(ratio("lost", F.lit(conversions))).alias("removal_effect"),
        zero_if_null(
            ratio("lost", losses.agg(F.sum("lost")).scalar()) * F.lit(conversions)
        ).alias("attributed_conversions"),
    )


def touch_attribution(
    spark: SparkSession, data_dir: str, *, window_days: int = 30
) -> DataFrame:
    """Attribute revenue to web channels using first-touch, last-touch and linear models."""
    touches = get_session_touches(read_web_events(spark, data_dir))
    return attribute_payments(
        read_measured_payments(spark, data_dir), touches, window_days
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute web conversions by removal effect: the drop in conversion probability without each channel."""
    return compute_removal_effects(read_web_events(spark, data_dir))
