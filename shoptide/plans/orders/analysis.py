"""Payment timeout analysis over stored order events. Only ``create`` and ``pay`` events are used."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    lit,
    percentile_approx,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shoptide.functions.times import HOUR, MINUTE, Seconds, window_end
from shoptide.operators.filters import filter_not_null
from shoptide.operators.sequences import FollowUpPattern

PAYMENT_TIMEOUT = 15 * MINUTE

# Status messages for each classification: per create event, per order, and at an order's deadline.
_CREATION_MESSAGES = {"paid": "payed successfully", "timeout": "timeout"}
_ORDER_MESSAGES = {
    "paid": "payed successfully",
    "paid_late": "payed but already timeout",
    "timeout": "order timeout",
    "missing_create": "already payed but not found create log",
}
_DEADLINE_MESSAGES = {"paid": "order payed successfully", "timeout": "order timeout"}

_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def _message(messages: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain(*messages.items())))[col("status")].alias("msg")


def filter_create_and_pay_events(order_event: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null order id and event time."""
    events = filter_not_null(order_event, "order_id", "epoch_s").filter(
        "event_type IN ('create', 'pay')"
    )
    return events.selectExpr(
        "order_id", "event_type = 'pay' AS is_pay", "epoch_s", "seq"
    )


def aggregate_order_times(order_event: DataFrame) -> DataFrame:
    """Return each order's earliest ``create_s`` and ``pay_s``, or null if the event is missing."""
    return (
        filter_create_and_pay_events(order_event)
        .groupBy("order_id")
        .agg(
            F.min(when(~col("is_pay"), col("epoch_s"))).alias("create_s"),
            F.min(when(col("is_pay"), col("epoch_s"))).alias("pay_s"),
        )
    )


def pay_status(timeout: Seconds) -> Column:
    """Derive ``status`` from the create and pay times. Payment exactly at the deadline is late."""
    return (
        when(col("create_s").isNull(), "missing_create")
        .when(col("pay_s").isNull(), "timeout")
        .when(col("pay_s") < col("create_s") + timeout, "paid")
        .otherwise("paid_late")
        .alias("status")
    )


def build_payment_follow_up(timeout: Seconds) -> FollowUpPattern:
    """Build the pattern for a create event followed by a payment in less than ``timeout``."""
    return FollowUpPattern(["order_id"], ~col("is_pay"), col("is_pay"), timeout)


def classify_creations(creations: DataFrame) -> DataFrame:
    """Classify create events as ``paid`` or ``timeout`` based on their ``followed`` flag."""
    classified = creations.selectExpr(
        "seq AS create_seq", "order_id", "IF(followed, 'paid', 'timeout') AS status"
    )
    return classified.select("*", _message(_CREATION_MESSAGES))


def classify_orders(order_times: DataFrame, timeout: Seconds) -> DataFrame:
    """Add ``status`` and ``msg`` columns based on each order's create and pay times."""
    classified = order_times.select(
        "order_id", "create_s", "pay_s", pay_status(timeout)
    )
    return classified.select("*", _message(_ORDER_MESSAGES))


def classify_orders_at_deadline(order_times: DataFrame, timeout: Seconds) -> DataFrame:
    """Classify each order by whether it was paid at or before its ``deadline``."""
    deadline = col("create_s") + timeout
    status = when(col("pay_s") <= deadline, "paid").when(
        deadline.isNotNull(), "timeout"
    )
    classified = order_times.select(
        "order_id", "create_s", "pay_s", status.alias("status")
    )
    return classified.select(
        "*", _message(_DEADLINE_MESSAGES), timestamp_seconds(deadline).alias("deadline")
    )


def order_timeout_pattern(
    order_event: DataFrame, *, timeout: Seconds = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each create event by whether a payment followed in less than ``timeout``."""
    return classify_creations(
        build_payment_follow_up(timeout).judge(
            filter_create_and_pay_events(order_event)
        )
    )


def order_pay_status(
    order_event: DataFrame, *, timeout: Seconds = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each order as paid on time, paid late, unpaid, or paid without a create event."""
    return classify_orders(aggregate_order_times(order_event), timeout).drop(
        "create_s", "pay_s"
    )


def order_timeout_warning(
    order_event: DataFrame, *, timeout: Seconds = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each created order as paid or timed out as of its deadline."""
    created_orders = filter_not_null(aggregate_order_times(order_event), "create_s")
    return classify_orders_at_deadline(created_orders, timeout).drop(
        "create_s", "pay_s"
    )


def order_status(
    order_event: DataFrame, *, timeout: Seconds = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return each order's creation time, payment time, payment delay and status."""
    return aggregate_order_times(order_event).select(
        "order_id",
        timestamp_seconds("create_s").alias("create_ts"),
        timestamp_seconds("pay_s").alias("pay_ts"),
        (col("pay_s") - col("create_s")).alias("pay_delay_s"),
        pay_status(timeout),
    )


def order_timeout_rate(
    order_event: DataFrame, *, timeout: Seconds = PAYMENT_TIMEOUT, size: Seconds = HOUR
) -> DataFrame:
    """Compute status counts, timeout rate and mean on-time payment delay per creation window."""
    status = col("status")
    orders = filter_not_null(order_status(order_event, timeout=timeout), "create_ts")
    return orders.groupBy(window_end(size, unix_seconds("create_ts"))).agg(
        count("*").alias("created"),
        count_if(status == "paid").alias("paid"),
        count_if(status == "paid_late").alias("paid_late"),
        count_if(status == "timeout").alias("unpaid"),
        (count_if(status != "paid") / count("*")).alias("timeout_rate"),
        avg(when(status == "paid", col("pay_delay_s"))).alias("mean_pay_delay_s"),
    )


def pay_delay_quantiles_approx(
    order_event: DataFrame, *, size: Seconds = HOUR, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 payment delay per creation window, using bounded memory.

    Each quantile is an observed delay, with a rank error of at most ``order_count / accuracy``.
    """
    pay_delay = col("pay_s") - col("create_s")
    quantiles = percentile_approx(pay_delay, list(_QUANTILES.values()), accuracy)
    paid_orders = filter_not_null(
        aggregate_order_times(order_event), "create_s", "pay_s"
    )
    return paid_orders.groupBy(window_end(size, "create_s")).agg(
        count("*").alias("order_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
