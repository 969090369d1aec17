"""Detection rules for login attempts.

A failure is an attempt whose ``event_type`` is exactly ``fail``. Any other value, including null,
ends a sequence of consecutive failures.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    timestamp_seconds,
)

from shoptide.functions.times import HOUR, MINUTE, Seconds, window_end
from shoptide.operators.bursts import detect_bursts, aggregate_by_second
from shoptide.operators.filters import filter_not_null
from shoptide.operators.graphs import connected_components
from shoptide.operators.joins import as_of_join, lookup_join
from shoptide.operators.ordered import OrderedWindow
from shoptide.operators.sequences import ARRIVAL_ORDER, EVENT_ORDER
from shoptide.plans.sales.analysis import get_placed_orders
from shoptide.sinks.tables import materialize

WITHIN_SECONDS = 2
MIN_FAILS = 2
IP_WINDOW_SIZE = 10 * MINUTE
MIN_USERS = 5

# Alert message templates, one per rule.
CONSECUTIVE_MESSAGE = "login fail in {within} seconds."
PATTERN_MESSAGE = "login fail!"
BURST_MESSAGE = "login fail in {within} seconds for %d times"


def get_login_attempts(login_event: DataFrame) -> DataFrame:
    """Return attempts with a non-null user id and event time, adding a ``failed`` flag."""
    failed = col("event_type").eqNullSafe("fail").alias("failed")
    return filter_not_null(login_event, "user_id", "epoch_s").select(
        "user_id", "epoch_s", "seq", failed
    )


def _is_consecutive_failure(within: Seconds, prefix: str = "") -> Column:
    """Check whether an attempt failed less than ``within`` after the previous attempt failed.

    Set ``prefix`` to read the attempt from a struct instead of the top-level columns.
    """
    previous_prefix = f"{prefix}before."
    return expr(
        f"{prefix}failed AND {previous_prefix}failed AND {prefix}epoch_s < {previous_prefix}epoch_s + {within}"
    )


def find_second_failures(
    attempts: DataFrame, order_by: Sequence[str], within: Seconds
) -> DataFrame:
    """Return the second attempt of each failure pair, with the first in the ``before`` struct.

    See :func:`find_failure_pairs` for how pairs are matched.
    """
    user_window = OrderedWindow.by(attempts, ["user_id"], order_by)
    pairs = user_window.with_previous("before", "epoch_s", "seq", "failed").rows
    return pairs.filter(_is_consecutive_failure(within))


def find_failure_pairs(
    attempts: DataFrame, order_by: Sequence[str], within: Seconds
) -> DataFrame:
    """Find each user's pairs of consecutive failures, with attempts sorted by ``order_by``.

    The second event time must be less than the first plus ``within``. Pairs can overlap.
    """
    return find_second_failures(attempts, order_by, within).selectExpr(
        "before.seq AS first_seq",
        "user_id",
        "timestamp_seconds(before.epoch_s) AS first_fail_ts",
        "timestamp_seconds(epoch_s) AS last_fail_ts",
        "2L AS fail_count",
    )


def aggregate_attempts_per_second(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts per user and second for burst detection."""
    return aggregate_by_second(attempts, ["user_id"], col("failed"))


def filter_failure_bursts(bursts: DataFrame, min_fails: int) -> DataFrame:
    """Return bursts of at least ``min_fails`` failures in the :func:`find_failure_pairs` schema."""
    return bursts.filter(col("hits") >= min_fails).selectExpr(
        "first_seq",
        "user_id",
        "timestamp_seconds(epoch_s) AS first_fail_ts",
        "timestamp_seconds(last_s) AS last_fail_ts",
        "hits AS fail_count",
    )


def build_pair_alerts(pairs: DataFrame, message: str, within: Seconds) -> DataFrame:
    """Build an alert for each failure pair using the ``message`` template."""
    message_col = lit(message.format(within=within)).alias("msg")
    return pairs.select("user_id", "first_fail_ts", "last_fail_ts", message_col)


def build_burst_alerts(bursts: DataFrame, within: Seconds, min_fails: int) -> DataFrame:
    """Build an alert for each burst of at least ``min_fails`` failures."""
    message_col = format_string(
        BURST_MESSAGE.format(within=within), "fail_count"
    ).alias("msg")
    qualifying_bursts = filter_failure_bursts(bursts, min_fails)
    return qualifying_bursts.select(
        "user_id", "first_fail_ts", "last_fail_ts", message_col, "fail_count"
    )


def login_fail_consecutive(
    login_event: DataFrame, *, within: Seconds = WITHIN_SECONDS
) -> DataFrame:
    """Alert when a user fails twice in a row in arrival order, less than ``within`` apart.

    A second failure with an earlier event time than the first always triggers an alert.
    """
    pairs = find_failure_pairs(get_login_attempts(login_event), ARRIVAL_ORDER, within)
    return build_pair_alerts(pairs, CONSECUTIVE_MESSAGE, within)


def login_fail_pattern(
    login_event: DataFrame, *, within: Seconds = WITHIN_SECONDS
) -> DataFrame:
    """Alert when a user fails twice in a row in event-time order, less than ``within`` apart."""
    pairs = find_failure_pairs(get_login_attempts(login_event), EVENT_ORDER, within)
    return build_pair_alerts(pairs, PATTERN_MESSAGE, within)


def login_fail_burst(
    login_event: DataFrame,
    *,
    within: Seconds = WITHIN_SECONDS,
    min_fails: int = MIN_FAILS,
) -> DataFrame:
    """Alert once per burst of consecutive failures occurring up to ``within`` after the first."""
    bursts = detect_bursts(
        aggregate_attempts_per_second(get_login_attempts(login_event)),
        ["user_id"],
        within,
    )
    return build_burst_alerts(bursts, within, min_fails)


def login_alerts(
    login_event: DataFrame,
    *,
    within: Seconds = WITHIN_SECONDS,
    min_fails: int = MIN_FAILS,
) -> DataFrame:
    """Union the alerts from all three failure rules, labelled by a ``rule`` column."""
    attempts = get_login_attempts(login_event)
    alerts_by_rule = {
        "consecutive": find_failure_pairs(attempts, ARRIVAL_ORDER, within),
        "pattern": find_failure_pairs(attempts, EVENT_ORDER, within),
        "burst": filter_failure_bursts(
            detect_bursts(aggregate_attempts_per_second(attempts), ["user_id"], within),
            min_fails,
        ),
    }
    labelled_alerts = [
        alerts.select(lit(rule).alias("rule"), "*")
        for rule, alerts in alerts_by_rule.items()
    ]
    return reduce(DataFrame.unionByName, labelled_alerts)


def filter_attempts_with_ip(login_event: DataFrame) -> DataFrame:
    """Return attempts with a non-null user id and a known IP address."""
    return filter_not_null(login_event, "user_id").filter("ip NOT IN ('', 'unknown')")


def filter_failures_with_ip(login_event: DataFrame) -> DataFrame:
    """Return failures that have a user id, an event time and a known IP address."""
    failures = filter_not_null(filter_attempts_with_ip(login_event), "epoch_s").filter(
        "event_type = 'fail'"
    )
    return failures.select(
        "ip", "user_id", "epoch_s", timestamp_seconds("epoch_s").alias("ts")
    )


def failure_aggregates() -> list[Column]:
    """Return aggregate expressions for an account's failure count and first and last failure time.

    They apply to the output of :func:`filter_failures_with_ip`.
    """
    return [
        count("*").alias("fails"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    ]


def build_ip_alerts(
    account_stats: DataFrame, window_cols: Sequence[str], min_users: int
) -> DataFrame:
    """Roll up :func:`failure_aggregates` by IP, keeping those with at least ``min_users`` users."""
    totals = account_stats.groupBy(*window_cols, "ip").agg(
        count("*").alias("user_count"),
        F.sum("fails").alias("fail_count"),
        F.min("first").alias("first_fail_ts"),
        F.max("last").alias("last_fail_ts"),
    )
    return totals.filter(col("user_count") >= min_users)


def login_fail_by_ip(
    login_event: DataFrame,
    *,
    size: Seconds = IP_WINDOW_SIZE,
    min_users: int = MIN_USERS,
) -> DataFrame:
    """Find IPs with failed logins on many accounts in one window, which per-user rules miss."""
    grouped_failures = filter_failures_with_ip(login_event).groupBy(
        window_end(size), "ip", "user_id"
    )
    return build_ip_alerts(
        grouped_failures.agg(*failure_aggregates()), ["window_end"], min_users
    )


def account_takeover_orders(
    login_event: DataFrame,
    sub_order: DataFrame,
    *,
    within: Seconds = WITHIN_SECONDS,
    lookback: Seconds = HOUR,
) -> DataFrame:
    """Find orders placed up to ``lookback`` after a suspicious login.

    A login is suspicious if it succeeds directly after two failures less than ``within`` apart.
    """
    attempts = filter_not_null(login_event, "user_id", "epoch_s").withColumn(
        "failed", col("event_type").eqNullSafe("fail")
    )
    history = (
        OrderedWindow.by(attempts, ["user_id"], EVENT_ORDER)
        .with_previous("before", "epoch_s", "failed")
        .with_previous("last", "epoch_s", "failed", "before")
        .rows
    )
    suspicious_logins = history.filter(
        (col("event_type") == "success") & _is_consecutive_failure(within, "last.")
    )
    logins = suspicious_logins.select("user_id", "epoch_s", "seq", "ip")
    orders = as_of_join(
        get_placed_orders(sub_order), logins, ["user_id"], lookback, "login"
    )
    return orders.filter("login IS NOT NULL").selectExpr(
        "order_id",
        "user_id",
        "timestamp_seconds(epoch_s) AS order_ts",
        "timestamp_seconds(login.epoch_s) AS login_ts",
        "login.ip",
    )


def login_attack_clusters(login_event: DataFrame) -> DataFrame:
    """Cluster attacked accounts by shared IPs that only had failed logins on those accounts.

    The cluster id is its smallest user id. Each IP is represented by the smallest user id linked
    to it, so a high-degree IP adds one edge per account rather than one per pair of accounts.
    """
    attempts = filter_attempts_with_ip(login_event).filter(
        "event_type IN ('fail', 'success')"
    )
    ip_user_links = (
        attempts.groupBy("ip", "user_id")
        .agg(bool_and(col("event_type") == "fail").alias("only_failed"))
        .filter("only_failed")
    )
    representatives = ip_user_links.groupBy("ip").agg(F.min("user_id").alias("target"))
    edges = lookup_join(ip_user_links, representatives, ["ip"], "inner").selectExpr(
        "user_id AS source", "target"
    )
    edges = materialize(edges, "attack_links")

    # Each IP adds exactly one self-loop on its representative, so self-loops give the IP count.
    users = edges.groupBy(col("source").alias("node")).agg(
        count_if(col("source") == col("target")).alias("addresses")
    )
    members = users.join(connected_components(edges), "node", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), "users"
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("user_count"),
        F.sum("addresses").alias("ip_count"),
    )
    return lookup_join(members, clusters, ["component"], "inner").selectExpr(
        "node AS user_id", "cluster_id", "user_count", "ip_count"
    )
