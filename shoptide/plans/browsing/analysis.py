"""Clickstream analyses of stored behavior events, ordered per user by event time, then arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    session_window,
    struct,
    timestamp_seconds,
)

from shoptide.functions.times import HOUR, MINUTE, Seconds
from shoptide.operators.filters import filter_not_null
from shoptide.operators.graphs import page_rank
from shoptide.operators.ordered import OrderedWindow
from shoptide.operators.ranking import top_k
from shoptide.operators.sequences import EVENT_ORDER, FollowUpPattern, funnel
from shoptide.plans.traffic.analysis import views

SESSION_GAP = 30 * MINUTE
CART_TIMEOUT = HOUR

# Maps each purchase funnel stage to its behavior type.
_FUNNEL_STAGES = {"viewed": "pv", "carted": "cart", "bought": "buy"}
_SESSION_COUNT_COLUMNS = ("event_count", "pv", "buy_count")


def select_session_events(user_behavior: DataFrame) -> DataFrame:
    """Select events with a non-null user and time, with the count columns to sum per session."""
    return filter_not_null(user_behavior, "user_id", "epoch_s").selectExpr(
        "user_id",
        "epoch_s",
        "1L AS event_count",
        "IF(behavior = 'pv', 1L, 0L) AS pv",
        "IF(behavior = 'buy', 1L, 0L) AS buy_count",
    )


def sessionize(events: DataFrame, idle: Seconds) -> DataFrame:
    """Group the output of :func:`select_session_events` into sessions.

    ``events`` may be a batch or streaming DataFrame and must have a ``clock`` timestamp column.
    """
    sessions = events.groupBy("user_id", session_window("clock", f"{idle} seconds"))
    return sessions.agg(
        timestamp_seconds(F.min("epoch_s")).alias("first_ts"),
        timestamp_seconds(F.max("epoch_s")).alias("last_ts"),
        *[F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS],
    ).drop("session_window")


def visitor_sessions(
    user_behavior: DataFrame, *, idle: Seconds = SESSION_GAP
) -> DataFrame:
    """Return user sessions with view and purchase counts, split at gaps longer than ``idle``."""
    by_user_second = select_session_events(user_behavior).groupBy("user_id", "epoch_s")
    counts = by_user_second.agg(
        *[F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS]
    )
    return sessionize(counts.withColumn("clock", timestamp_seconds("epoch_s")), idle)


def purchase_funnel(user_behavior: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach each funnel stage (view, cart, buy) per category.

    Each pair is attributed to the category of its first view.
    """
    user_item_stages = funnel(
        filter_not_null(user_behavior, "user_id", "item_id", "epoch_s"),
        keys=["user_id", "item_id"],
        position=struct(*EVENT_ORDER, "category_id"),
        steps={
            stage: col("behavior") == behavior
            for stage, behavior in _FUNNEL_STAGES.items()
        },
    )
    return user_item_stages.groupBy("entered.category_id").agg(
        *[count_if(stage).alias(stage) for stage in _FUNNEL_STAGES]
    )


def select_cart_events(user_behavior: DataFrame) -> DataFrame:
    """Select add-to-cart and purchase events with a non-null user, item and time."""
    events = filter_not_null(user_behavior, "user_id", "item_id", "epoch_s")
    return events.filter("behavior IN ('cart', 'buy')").drop("category_id")


def purchase_after_cart(timeout: Seconds) -> FollowUpPattern:
    """Return the pattern for a user buying an item less than ``timeout`` after an add-to-cart."""
    behavior = col("behavior")
    return FollowUpPattern(
        ["user_id", "item_id"], behavior == "cart", behavior == "buy", timeout
    )


def build_abandoned_cart_alerts(
    resolved_carts: DataFrame, timeout: Seconds
) -> DataFrame:
    """Build an alert for each resolved add-to-cart event with no matching purchase."""
    return resolved_carts.filter("NOT followed").select(
        "seq",
        "user_id",
        "item_id",
        timestamp_seconds("epoch_s").alias("cart_ts"),
        timestamp_seconds(col("epoch_s") + timeout).alias("deadline"),
    )


def abandoned_carts(
    user_behavior: DataFrame, *, timeout: Seconds = CART_TIMEOUT
) -> DataFrame:
    """Find items that were added to a cart and not purchased in less than ``timeout``."""
    return build_abandoned_cart_alerts(
        purchase_after_cart(timeout).judge(select_cart_events(user_behavior)), timeout
    )


def item_moves(user_behavior: DataFrame, *, idle: Seconds = SESSION_GAP) -> DataFrame:
    """Count transitions between consecutive views of different items within a session."""
    item_views = views(user_behavior, "user_id", "item_id").select(
        "user_id", "item_id", *EVENT_ORDER
    )
    user_window = OrderedWindow.by(item_views, ["user_id"], EVENT_ORDER)
    view_pairs = user_window.with_previous("before", "item_id", "epoch_s").rows
    transitions = view_pairs.filter(
        f"item_id != before.item_id AND epoch_s - before.epoch_s <= {idle}"
    )
    return transitions.groupBy(
        col("before.item_id").alias("item_id"), col("item_id").alias("next_item_id")
    ).agg(count("*").alias("cnt"))


def next_viewed_items(
    user_behavior: DataFrame, *, idle: Seconds = SESSION_GAP, top: int = 3
) -> DataFrame:
    """Return the ``top`` items most often viewed directly after each item."""
    transitions = item_moves(user_behavior, idle=idle)
    ranked = top_k(transitions, ["item_id"], [desc("cnt"), "next_item_id"], top)
    return ranked.select("item_id", "rank", "next_item_id", "cnt")


def item_view_rank(
    user_behavior: DataFrame,
    *,
    idle: Seconds = SESSION_GAP,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Score items with weighted PageRank over the view transition graph. Scores sum to 1."""
    edges = item_moves(user_behavior, idle=idle).toDF("source", "target", "weight")
    return page_rank(edges, damping, iterations).withColumnRenamed("node", "item_id")
