"""Jobs that monitor order payment deadlines.

Deadlines expire as the watermark advances, so an order gets a status even without further events.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit

from shoptide.functions.times import Seconds
from shoptide.plans.orders import analysis, risk
from shoptide.plans.orders.analysis import PAYMENT_TIMEOUT
from shoptide.plans.orders.verdicts import OrderStatusRule, add_status_query
from shoptide.sinks.tables import claim_table_path, materialize, overwrite_table
from shoptide.sources.feeds import ORDER_EVENT, SUB_ORDER
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import buffer_until_watermark, resolve_follow_ups

CREATION_STATUS_SCHEMA = "create_seq bigint, order_id bigint, status string, msg string"
ORDER_STATUS_SCHEMA = "order_id bigint, status string, msg string"


def read_watermarked_events(
    job: StreamingJob, order_event: str, delay: Seconds
) -> DataFrame:
    """Read create and pay events as a watermarked stream, with ``delay`` as allowed lateness."""
    events = job.read(
        order_event, ORDER_EVENT, ["order_id"], AdmissionPolicy(delay), needs_seq=True
    )
    return job.watermarked(analysis.filter_create_and_pay_events(events), delay)


def order_timeout_pattern(
    spark: SparkSession,
    order_event: str,
    output: str,
    *,
    timeout: Seconds = PAYMENT_TIMEOUT,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each create event to ``paid`` if a payment follows in time, else to ``timeouts``."""
    table_by_status = {"paid": "paid", "timeout": "timeouts"}

    def process_batch(batch: MicroBatch) -> None:
        create_events = resolve_follow_ups(
            batch, analysis.build_payment_follow_up(timeout)
        )
        batch.route(
            analysis.classify_creations(create_events), col("status"), table_by_status
        )

    job = StreamingJob(spark, output, pace, timeout=timeout)
    job.for_each_batch(
        "verdicts",
        buffer_until_watermark(read_watermarked_events(job, order_event, delay)),
        process_batch,
    )
    job.run()
    return job.tables(table_by_status.values(), CREATION_STATUS_SCHEMA)


def order_pay_status(
    spark: SparkSession,
    order_event: str,
    output: str,
    *,
    timeout: Seconds = PAYMENT_TIMEOUT,
    grace: Seconds = 0,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append orders paid on time to ``paid`` and all other orders to ``exceptions``.

    An order is classified as soon as it has both a create and a pay event. A missing event is
    reported ``timeout`` plus ``grace`` after the other. If it eventually arrives, however late, the
    new status replaces the old one, so the two tables together hold one row per classified order.
    """
    rule = OrderStatusRule(
        is_complete=col("create_s").isNotNull() & col("pay_s").isNotNull(),
        waits_from=least("create_s", "pay_s"),
        wait=timeout + grace,
        judge=lambda order_times: analysis.classify_orders(order_times, timeout),
        table=expr("IF(status = 'paid', 'paid', 'exceptions')"),
        tables=("paid", "exceptions"),
    )
    job = StreamingJob(spark, output, pace, timeout=timeout, grace=grace)
    add_status_query(job, order_event, delay, rule)
    job.run()
    return job.tables(rule.tables, ORDER_STATUS_SCHEMA)


def order_timeout_warning(
    spark: SparkSession,
    order_event: str,
    output: str,
    *,
    timeout: Seconds = PAYMENT_TIMEOUT,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each created order to ``verdicts`` as paid or timed out once its deadline expires.

    Duplicate events have no effect. A late event with an earlier event time than those already seen
    replaces the order's status, so the table always holds one row per classified order.
    """
    # The deadline is inclusive, so wait one extra second for a payment exactly at the deadline.
    rule = OrderStatusRule(
        is_complete=lit(False),
        waits_from=col("create_s"),
        wait=timeout + 1,
        judge=lambda order_times: analysis.classify_orders_at_deadline(
            order_times, timeout
        ),
        table=lit("verdicts"),
        tables=("verdicts",),
    )
    job = StreamingJob(spark, output, pace, timeout=timeout)
    add_status_query(job, order_event, delay, rule)
    job.run()
    return job.table("verdicts", f"{ORDER_STATUS_SCHEMA}, deadline timestamp")


def order_status_backfill(
    spark: SparkSession,
    order_event: str,
    output: str,
    *,
    timeout: Seconds = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Overwrite ``orders`` with event times, payment delay and status, partitioned by status."""
    events = read_stored(spark, order_event, ORDER_EVENT).accepted
    orders = analysis.order_status(events, timeout=timeout)
    return overwrite_table(orders, f"{output}/orders", partition_by=["status"])


def order_timeout_risk(
    spark: SparkSession,
    order_event: str,
    sub_order: str,
    output: str,
    *,
    cutoff: int,
    timeout: Seconds = PAYMENT_TIMEOUT,
    retrain: bool = True,
) -> DataFrame:
    """Score orders created at or after ``cutoff`` (epoch seconds) and overwrite ``risks``.

    The model is trained on orders whose outcome is known by the cutoff, saved to ``model``, and
    reloaded for scoring. If ``retrain`` is false, the model saved by a previous run is used.
    """
    events = read_stored(spark, order_event, ORDER_EVENT).accepted
    order_lines = read_stored(spark, sub_order, SUB_ORDER).accepted
    features = materialize(
        risk.order_features(events, order_lines, cutoff, timeout), "order_features"
    )
    if retrain:
        claim_table_path(spark, f"{output}/model")
        risk.train(features).write().overwrite().save(f"{output}/model")
    model = LogisticRegressionModel.load(f"{output}/model")
    risk_scores = risk.score(model, features.filter(col("create_s") >= cutoff))
    return overwrite_table(risk_scores, f"{output}/risks")
