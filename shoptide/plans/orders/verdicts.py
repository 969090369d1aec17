"""Maintain one up-to-date status row per order, even with late or out-of-order events.

Spark's state store retains each order's earliest create and pay times indefinitely; this is only a
few numbers, looked up by key. An order is emitted only in a micro-batch that changes either time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shoptide.functions.times import Seconds
from shoptide.plans.orders.analysis import filter_create_and_pay_events
from shoptide.sinks.tables import claim_table_path, create_empty_df, read_table
from shoptide.sources.feeds import ORDER_EVENT
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.stateful import PendingRows


@dataclass(frozen=True, eq=False)
class OrderStatusRule:
    """Rule for when and how to classify an order from its ``create_s`` and ``pay_s``.

    An order is classified once ``is_complete`` is true, or ``wait`` seconds after ``waits_from``.
    It is skipped while ``waits_from`` is null. ``judge`` computes the status rows, and ``table``
    selects which of ``tables`` each row is written to.
    """

    is_complete: Column
    waits_from: Column
    wait: Seconds
    judge: Callable[[DataFrame], DataFrame]
    table: Column
    tables: Sequence[str]


def _get_changed_orders(events: DataFrame) -> DataFrame:
    """Return orders whose earliest create or pay time changed, with ``is_new`` and ``latest_s``."""
    event_times = struct("epoch_s", "batch_time")
    latest_batch_time = F.max("batch_time")
    first_create, first_pay = (
        F.min(when(col("is_pay") == is_pay, event_times)) for is_pay in (False, True)
    )
    events_by_order = events.withColumn("batch_time", current_timestamp()).groupBy(
        "order_id"
    )
    return events_by_order.agg(
        first_create["epoch_s"].alias("create_s"),
        first_pay["epoch_s"].alias("pay_s"),
        F.max("epoch_s").alias("latest_s"),
        (F.min("batch_time") == latest_batch_time).alias("is_new"),
        (
            greatest(first_create["batch_time"], first_pay["batch_time"])
            == latest_batch_time
        ).alias("has_changed"),
    ).filter("has_changed")


def _get_previously_seen_orders(
    batch: MicroBatch, changed_orders: DataFrame
) -> DataFrame:
    """Materialize the ``changed_orders`` seen in an earlier batch as a separate table.

    Spark uses the cached batch only for its first reference in a plan. A self-join against a subset
    of the batch would recompute the stateful aggregation for each additional reference.
    """
    if batch.number == 0 or not batch.size:
        return create_empty_df(changed_orders.sparkSession, changed_orders.schema)
    return batch.store(changed_orders.filter("NOT is_new"), "returning")


def _retract_statuses(
    job: StreamingJob, batch: MicroBatch, orders: DataFrame, rule: OrderStatusRule
) -> None:
    """Delete the stored statuses of ``orders``, rewriting only the affected batch partitions."""
    min_epoch_s, max_epoch_s = orders.selectExpr(
        "min(least(create_s, pay_s))", "max(latest_s)"
    ).first()
    if min_epoch_s is None:
        return
    retractions = orders.select("order_id", lit(True).alias("is_retracted"))
    schema = StructType([*rule.judge(orders).schema]).add("batch", "long")
    # Status rows include the order's event times, so this filter lets the reader skip most files.
    in_time_range = col("create_s").between(min_epoch_s, max_epoch_s) | col(
        "pay_s"
    ).between(min_epoch_s, max_epoch_s)
    for table in rule.tables:
        stored_rows = read_table(job.spark, f"{job.output}/{table}", schema)
        stale_rows = stored_rows.filter(
            in_time_range & (col("batch") < batch.number)
        ).join(retractions, "order_id")
        affected_batches = stored_rows.filter(
            col("batch").isin(stale_rows.agg(collect_set("batch")).first()[0])
        )
        flagged_rows = affected_batches.join(retractions, "order_id", "left").fillna(
            {"is_retracted": False}
        )
        batch.retract(table, flagged_rows)


def add_status_query(
    job: StreamingJob, order_event: str, delay: Seconds, rule: OrderStatusRule
) -> None:
    """Add the query that writes order statuses to ``job``, with a watermark delay of ``delay``."""

    def process_batch(batch: MicroBatch) -> None:
        changed_orders = batch.rows.withColumn("epoch_s", rule.waits_from).filter(
            "epoch_s IS NOT NULL"
        )
        order_times = changed_orders.select("order_id", "create_s", "pay_s", "epoch_s")
        seen_orders = _get_previously_seen_orders(batch, changed_orders)
        pending = PendingRows(
            batch, order_times.schema, seen_orders.select("order_id"), rule.wait
        )
        _retract_statuses(
            job, batch, seen_orders.join(pending.taken, "order_id", "left_anti"), rule
        )

        orders = order_times.union(
            pending.taken.join(seen_orders, "order_id", "left_anti")
        )
        is_ready = rule.is_complete | ~pending.is_open(batch.watermark)
        pending.put_back(order_times.filter(~is_ready))
        routes = {table: table for table in rule.tables}
        batch.route(rule.judge(orders.filter(is_ready)), rule.table, routes)

    for table in rule.tables:
        claim_table_path(job.spark, f"{job.output}/{table}")
    events = filter_create_and_pay_events(
        job.read(order_event, ORDER_EVENT, ["order_id"], AdmissionPolicy())
    )
    changes = _get_changed_orders(job.watermarked(events, delay))
    job.for_each_batch("verdicts", changes, process_batch, "update", due_every=1)
