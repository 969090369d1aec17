"""Jobs that reconcile the payment stream against the receipt stream.

The slower of the two streams determines the watermark, so rows are not reported as unmatched just
because the other stream is lagging.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, unix_seconds

from shoptide.functions.times import HOUR, Seconds
from shoptide.operators.joins import TimeRangeJoin
from shoptide.plans.payments import analysis
from shoptide.plans.payments.analysis import TOLERANCE_SECONDS
from shoptide.sinks.tables import overwrite_table
from shoptide.sources.feeds import ORDER_EVENT, RECEIPT, SUB_ORDER
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import buffer_until_watermark, aggregate_per_window

PAIRS_SCHEMA = (
    "tx_id string, order_id bigint, event_type string, pay_ts timestamp,"
    " pay_channel string, receipt_ts timestamp"
)
ONE_TO_ONE_SCHEMA = "status string, tx_id string, pay_seq bigint, receipt_seq bigint"
CHANNEL_RATES_SCHEMA = (
    "window_end timestamp, pay_channel string,"
    " receipt_count bigint, matched_count bigint, match_rate double"
)

# The output table for each status.
_TABLE_BY_STATUS = {
    "matched": "matches",
    "unmatched_pay": "unmatched_payments",
    "unmatched_receipt": "unmatched_receipts",
}


def _read_watermarked_streams(
    job: StreamingJob,
    order_event: str,
    receipt: str,
    delay: Seconds,
    needs_seq: bool = False,
    margin: Seconds = 0,
) -> tuple[DataFrame, DataFrame]:
    read_stream = partial(
        job.read, needs_seq=needs_seq, admission=AdmissionPolicy(delay)
    )
    payments = analysis.filter_with_tx_id(read_stream(order_event, ORDER_EVENT))
    receipts = read_stream(receipt, RECEIPT)
    return job.watermarked(payments, delay + margin), job.watermarked(
        receipts, delay + margin
    )


def tx_interval_join(
    spark: SparkSession,
    order_event: str,
    receipt: str,
    output: str,
    *,
    lower: Seconds = -TOLERANCE_SECONDS,
    upper: Seconds = TOLERANCE_SECONDS,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Join payments to their receipts ``lower`` to ``upper`` seconds later; append to ``pairs``."""
    job = StreamingJob(spark, output, pace, lower=lower, upper=upper)
    # A stream-stream join treats a row exactly at the watermark as late, so add a one-second margin.
    payments, receipts = _read_watermarked_streams(
        job, order_event, receipt, delay, margin=1
    )
    # Repeat the time range condition on the watermark columns so Spark can evict join state.
    watermark_condition = expr(
        f"right.clock >= left.clock - INTERVAL {max(-lower, 0)} SECONDS"
        f" AND right.clock <= left.clock + INTERVAL {max(upper, 0)} SECONDS"
    )
    range_join = TimeRangeJoin(["tx_id"], lower, upper)
    pairs = range_join.join(
        payments, analysis.filter_with_tx_id(receipts), also=watermark_condition
    )
    job.append("pairs", pairs.select(*analysis.pair_columns()))
    job.run()
    return job.table("pairs", PAIRS_SCHEMA)


def tx_reconcile(
    spark: SparkSession,
    order_event: str,
    receipt: str,
    output: str,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Reconcile both streams into ``matches``, ``unmatched_payments`` and ``unmatched_receipts``.

    A row is emitted once the watermark rules out any further match within ``tolerance``.
    """

    def process_batch(batch: MicroBatch) -> None:
        entries = batch.with_carried(batch.rows)
        results = analysis.reconcile(entries, tolerance)
        match_deadline = unix_seconds(coalesce("pay_ts", "receipt_ts")) + tolerance
        batch.route(
            results.filter(batch.just_passed(match_deadline)),
            col("status"),
            _TABLE_BY_STATUS,
        )
        _carry_over_match_candidates(batch, entries, tolerance)

    job = StreamingJob(spark, output, pace, tolerance=tolerance)
    stream = analysis.ledger(
        *_read_watermarked_streams(job, order_event, receipt, delay, needs_seq=True)
    )
    job.for_each_batch("results", buffer_until_watermark(stream), process_batch)
    job.run()
    return job.tables(_TABLE_BY_STATUS.values(), f"status string, {PAIRS_SCHEMA}")


def _carry_over_match_candidates(
    batch: MicroBatch, entries: DataFrame, tolerance: Seconds
) -> None:
    """Carry pending entries, and finalized entries they may match, over to the next batch."""
    batch.carry(entries.filter(col("epoch_s") + 2 * tolerance >= batch.watermark))


def tx_match_one_to_one(
    spark: SparkSession,
    order_event: str,
    receipt: str,
    output: str,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Reconcile like ``tx_reconcile``, but one-to-one, so duplicates are reported as unmatched."""

    def process_batch(batch: MicroBatch) -> None:
        paired_entries = analysis.pair_one_to_one(
            batch.with_carried(batch.rows), tolerance
        )
        paired_entries = batch.hold_to_split(paired_entries)
        is_pending = expr(
            f"is_last AND partner_seq IS NULL AND epoch_s + {tolerance} >= {batch.watermark}"
        )
        results = analysis.build_one_to_one_results(paired_entries.filter(~is_pending))
        batch.route(results, col("status"), _TABLE_BY_STATUS)
        batch.carry(paired_entries.filter(is_pending).select(*batch.rows.columns))

    job = StreamingJob(spark, output, pace, tolerance=tolerance)
    stream = analysis.ledger(
        *_read_watermarked_streams(job, order_event, receipt, delay, needs_seq=True)
    )
    entries = stream.drop("order_id", "event_type", "pay_channel")
    job.for_each_batch("results", buffer_until_watermark(entries), process_batch)
    job.run()
    return job.tables(_TABLE_BY_STATUS.values(), ONE_TO_ONE_SCHEMA)


def pay_channel_health(
    spark: SparkSession,
    order_event: str,
    receipt: str,
    output: str,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
    size: Seconds = HOUR,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append the receipt match rate per channel and closed window to ``channels``."""

    def process_batch(batch: MicroBatch) -> None:
        counts_per_second = batch.with_carried(batch.rows)
        match_counts = analysis.count_receipt_matches(counts_per_second, tolerance)
        finalized_counts = match_counts.filter(
            batch.just_passed(col("epoch_s") + tolerance)
        )
        totals = analysis.aggregate_channel_totals(
            batch.with_carried(finalized_counts, "totals"), size
        )
        totals = batch.hold_to_split(totals)
        is_closed = col("epoch_s") + size + tolerance <= batch.watermark
        batch.append(
            channels=analysis.compute_channel_rates(totals.filter(is_closed), size)
        )
        batch.carry(totals.filter(~is_closed), "totals")
        _carry_over_match_candidates(batch, counts_per_second, tolerance)

    job = StreamingJob(spark, output, pace, tolerance=tolerance, size=size)
    stream = analysis.ledger(
        *_read_watermarked_streams(job, order_event, receipt, delay)
    )
    group_keys = ["is_receipt", "tx_id", "pay_channel"]
    counts_stream = aggregate_per_window(
        stream, 1, group_keys, count("*").alias("cnt")
    ).drop("window")
    job.for_each_batch("channels", counts_stream, process_batch)
    job.run()
    return job.table("channels", CHANNEL_RATES_SCHEMA)


def tx_unmatched(
    spark: SparkSession,
    order_event: str,
    receipt: str,
    output: str,
    *,
    tolerance: Seconds = TOLERANCE_SECONDS,
) -> DataFrame:
    """Overwrite ``exceptions`` with the unmatched stored rows, partitioned by status."""
    exceptions = analysis.tx_unmatched(
        read_stored(spark, order_event, ORDER_EVENT).accepted,
        read_stored(spark, receipt, RECEIPT).accepted,
        tolerance=tolerance,
    )
    return overwrite_table(exceptions, f"{output}/exceptions", partition_by=["status"])


def order_settlement(
    spark: SparkSession, order_event: str, receipt: str, sub_order: str, output: str
) -> DataFrame:
    """Overwrite ``orders`` with order amounts and paid/received counts, partitioned by status."""
    orders = analysis.order_settlement(
        read_stored(spark, order_event, ORDER_EVENT).accepted,
        read_stored(spark, receipt, RECEIPT).accepted,
        read_stored(spark, sub_order, SUB_ORDER).accepted,
    )
    return overwrite_table(orders, f"{output}/orders", partition_by=["status"])
