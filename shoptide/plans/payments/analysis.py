"""Transformations that reconcile payments against receipts.

A *payment* is any order event that has a transaction id. Ids must match exactly, and an empty id
is treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    timestamp_seconds,
    when,
)

from shoptide.functions.times import HOUR, Seconds, floor_to, window_end
from shoptide.operators.filters import filter_not_null
from shoptide.operators.joins import TimeRangeJoin, lookup_join, with_nearest_gap
from shoptide.operators.sequences import match_one_to_one

TOLERANCE_SECONDS = 5

_HAS_TRANSACTION = "tx_id != ''"
_UNMATCHED_STATUS = "IF(is_receipt, 'unmatched_receipt', 'unmatched_pay')"


def filter_with_tx_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-empty transaction id."""
    return df.filter(_HAS_TRANSACTION)


def ledger(order_event: DataFrame, receipt: DataFrame) -> DataFrame:
    """Union payments and all receipts into one table or stream with an ``is_receipt`` flag."""
    payments = filter_with_tx_id(order_event).withColumn("is_receipt", lit(False))
    receipts = receipt.withColumn("is_receipt", lit(True))
    return payments.unionByName(receipts, allowMissingColumns=True)


def _build_timestamped_ledger(order_event: DataFrame, receipt: DataFrame) -> DataFrame:
    return filter_not_null(ledger(order_event, receipt), "epoch_s")


def _split_payments_and_receipts(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    entries_with_id = filter_with_tx_id(entries)
    return entries_with_id.filter("NOT is_receipt"), entries_with_id.filter(
        "is_receipt"
    )


def pair_columns() -> list[Column]:
    """Return the output columns for a join of payments (left) and receipts (right)."""
    return [
        col("left.tx_id"),
        col("left.order_id"),
        col("left.event_type"),
        timestamp_seconds("left.epoch_s").alias("pay_ts"),
        col("right.pay_channel"),
        timestamp_seconds("right.epoch_s").alias("receipt_ts"),
    ]


def tx_interval_join(
    order_event: DataFrame,
    receipt: DataFrame,
    *,
    lower: Seconds = -TOLERANCE_SECONDS,
    upper: Seconds = TOLERANCE_SECONDS,
) -> DataFrame:
    """Join each payment on ``tx_id`` to all receipts ``lower`` to ``upper`` seconds after it."""
    range_join = TimeRangeJoin(["tx_id"], lower, upper)
    return range_join.join(
        *_split_payments_and_receipts(_build_timestamped_ledger(order_event, receipt))
    ).select(*pair_columns())


def reconcile(entries: DataFrame, tolerance: Seconds) -> DataFrame:
    """Return the matched pairs and the unmatched entries of a :func:`ledger`."""
    payments, receipts = _split_payments_and_receipts(entries)
    range_join = TimeRangeJoin(["tx_id"], -tolerance, tolerance)
    status = expr("IF(right.epoch_s IS NULL, 'unmatched_pay', 'matched') AS status")
    payment_results = range_join.join(payments, receipts, "left").select(
        status, *pair_columns()
    )
    # Receipts without an id bypass the join: they never match and would skew a single task.
    receipts_without_id = entries.filter(
        f"is_receipt AND ({_HAS_TRANSACTION}) IS NOT TRUE"
    )
    unmatched_receipts = range_join.right_without_partner(
        payments, receipts
    ).unionByName(receipts_without_id)
    receipt_results = unmatched_receipts.selectExpr(
        "'unmatched_receipt' AS status",
        "tx_id",
        "pay_channel",
        "timestamp_seconds(epoch_s) AS receipt_ts",
    )
    return payment_results.unionByName(receipt_results, allowMissingColumns=True)


def tx_reconcile(
    order_event: DataFrame,
    receipt: DataFrame,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return all pairs matched within ``tolerance``, plus unmatched payments and receipts."""
    return reconcile(_build_timestamped_ledger(order_event, receipt), tolerance)


def pair_one_to_one(entries: DataFrame, tolerance: Seconds) -> DataFrame:
    """Match :func:`ledger` entries that have a transaction id, using each entry at most once."""
    entries_with_id = filter_with_tx_id(entries).select(
        "tx_id", "is_receipt", "epoch_s", "seq"
    )
    return match_one_to_one(entries_with_id, ["tx_id"], "is_receipt", tolerance)


def build_one_to_one_results(paired_entries: DataFrame) -> DataFrame:
    """Return one row per matched pair and one per unmatched entry."""
    return paired_entries.filter("NOT is_receipt OR partner_seq IS NULL").selectExpr(
        f"IF(partner_seq IS NULL, {_UNMATCHED_STATUS}, 'matched') AS status",
        "tx_id",
        "IF(is_receipt, NULL, seq) AS pay_seq",
        "IF(is_receipt, seq, partner_seq) AS receipt_seq",
    )


def tx_match_one_to_one(
    order_event: DataFrame,
    receipt: DataFrame,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
) -> DataFrame:
    """Reconcile payments and receipts one-to-one, so duplicates are reported as unmatched."""
    return build_one_to_one_results(
        pair_one_to_one(_build_timestamped_ledger(order_event, receipt), tolerance)
    )


def tx_unmatched(
    order_event: DataFrame,
    receipt: DataFrame,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
) -> DataFrame:
    """Return entries with no match within ``tolerance`` and the gap to their nearest candidate."""
    entries = _build_timestamped_ledger(order_event, receipt).select(
        "tx_id", "is_receipt", "epoch_s", "seq"
    )
    entries_with_gap = with_nearest_gap(
        filter_with_tx_id(entries), ["tx_id"], "is_receipt"
    )
    entries_without_id = entries.filter(f"({_HAS_TRANSACTION}) IS NOT TRUE")
    all_entries = entries_with_gap.unionByName(
        entries_without_id, allowMissingColumns=True
    )
    return all_entries.filter(
        f"nearest_gap_s IS NULL OR nearest_gap_s > {tolerance}"
    ).selectExpr(
        f"{_UNMATCHED_STATUS} AS status",
        "seq",
        "tx_id",
        "timestamp_seconds(epoch_s) AS ts",
        "nearest_gap_s",
    )


def tx_reconcile_by_id(order_event: DataFrame, receipt: DataFrame) -> DataFrame:
    """Reconcile and count payments and receipts per transaction id, with no time constraint."""
    is_receipt = col("is_receipt")
    event_ts = timestamp_seconds("epoch_s")
    has_both_sides = bool_or(is_receipt) & bool_or(~is_receipt)
    status = (
        when(has_both_sides, "matched")
        .when(bool_or(is_receipt), "unmatched_receipt")
        .otherwise("unmatched_pay")
    )
    transactions = filter_with_tx_id(ledger(order_event, receipt)).groupBy("tx_id")
    return transactions.agg(
        status.alias("status"),
        count_if(~is_receipt).alias("pay_count"),
        count_if(is_receipt).alias("receipt_count"),
        F.min(when(~is_receipt, event_ts)).alias("first_pay_ts"),
        F.min(when(is_receipt, event_ts)).alias("first_receipt_ts"),
    )


def count_receipt_matches(
    counts_per_second: DataFrame, tolerance: Seconds
) -> DataFrame:
    """Return partial counts of all receipts and of those with a payment within ``tolerance``.

    ``counts_per_second`` is a :func:`ledger` pre-aggregated per second, with row counts in ``cnt``.
    """
    payments, receipts = _split_payments_and_receipts(counts_per_second)
    matched_receipts = TimeRangeJoin(["tx_id"], -tolerance, tolerance).join(
        receipts, payments, "left_semi"
    )
    columns = ["epoch_s", "pay_channel"]
    return (
        counts_per_second.filter("is_receipt")
        .selectExpr(*columns, "cnt AS receipt_count", "0L AS matched_count")
        .unionByName(
            matched_receipts.selectExpr(
                *columns, "0L AS receipt_count", "cnt AS matched_count"
            )
        )
    )


def aggregate_channel_totals(match_counts: DataFrame, size: Seconds) -> DataFrame:
    """Sum :func:`count_receipt_matches` per channel and window. ``epoch_s`` is the window start."""
    return match_counts.groupBy(
        floor_to("epoch_s", size).alias("epoch_s"), "pay_channel"
    ).agg(
        F.sum("receipt_count").alias("receipt_count"),
        F.sum("matched_count").alias("matched_count"),
    )


def compute_channel_rates(totals: DataFrame, size: Seconds) -> DataFrame:
    """Compute the window end and ``match_rate`` from :func:`aggregate_channel_totals` output."""
    match_rate = (col("matched_count") / col("receipt_count")).alias("match_rate")
    return totals.select(
        window_end(size), "pay_channel", "receipt_count", "matched_count", match_rate
    )


def pay_channel_health(
    order_event: DataFrame,
    receipt: DataFrame,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
    size: Seconds = HOUR,
) -> DataFrame:
    """Compute the share of receipts with a payment within ``tolerance``, per window and channel."""
    entries = _build_timestamped_ledger(order_event, receipt)
    entries_by_second = entries.groupBy("epoch_s", "is_receipt", "tx_id", "pay_channel")
    match_counts = count_receipt_matches(
        entries_by_second.agg(count("*").alias("cnt")), tolerance
    )
    return compute_channel_rates(aggregate_channel_totals(match_counts, size), size)


def order_settlement(
    order_event: DataFrame, receipt: DataFrame, sub_order: DataFrame
) -> DataFrame:
    """Return each order's amount, distinct paid and received transaction counts, and status."""
    payments = filter_with_tx_id(order_event.filter("event_type = 'pay'")).select(
        "order_id", "tx_id"
    )
    receipts = filter_with_tx_id(receipt).select(
        "tx_id", lit(True).alias("is_received")
    )
    order_facts = (
        lookup_join(payments.distinct(), receipts.distinct(), ["tx_id"])
        .unionByName(order_event.select("order_id"), allowMissingColumns=True)
        .unionByName(
            sub_order.selectExpr("order_id", "price * quantity AS amount"),
            allowMissingColumns=True,
        )
    )
    orders = (
        filter_not_null(order_facts, "order_id")
        .groupBy("order_id")
        .agg(
            F.sum("amount").alias("amount"),
            count("tx_id").alias("tx_count"),
            count("is_received").alias("received_count"),
        )
    )
    return orders.withColumn(
        "status",
        when(col("tx_count") == 0, "no_transaction")
        .when(col("received_count") == 0, "not_received")
        .when(col("received_count") == 1, "settled")
        .otherwise("overpaid"),
    )
