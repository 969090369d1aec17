"""Jobs that maintain the sales dashboards. A bare ``messages`` path is read as a raw JSON table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    lit,
    struct,
    unix_seconds,
)

from shoptide.functions.times import (
    DAY,
    SHOP_UTC_OFFSET,
    Seconds,
    epoch_to_date,
    floor_div,
)
from shoptide.plans.sales import analysis
from shoptide.session import run_concurrently
from shoptide.sinks.days import DayRange, overwrite_day_partitions
from shoptide.sinks.tables import overwrite_table
from shoptide.sources.feeds import SUB_ORDER
from shoptide.sources.inputs import default_to_raw_source, read_stored
from shoptide.sources.order_messages import SALE_COLUMNS
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, LONG_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import deduplicate_per_window, aggregate_per_window

SITE_TOTALS_SCHEMA = (
    "day date, site_id bigint, site_name string, name_seq bigint,"
    " order_count bigint, sub_order_count bigint, quantity_sum bigint, gmv bigint"
)
BEST_SELLERS_SCHEMA = "day date, site_id bigint, rank int, merchandise_id bigint, quantity_sum bigint, gmv bigint"


def _maintain_site_totals(
    job: StreamingJob, lines: DataFrame, utc_offset: Seconds
) -> DataFrame:
    """Deduplicate messages and orders, and merge each micro-batch into ``site_totals``.

    Each message and order has its own state store entry, so a large site's orders are distributed
    across the cluster instead of being collected into a single set.
    """

    def merge_site_totals(batch: MicroBatch) -> None:
        dated_rows = batch.rows.select("*", epoch_to_date("epoch_s", utc_offset))
        is_order = col("order_id").isNotNull()
        batch_totals = batch.hold(
            analysis.site_totals(
                dated_rows.filter(~is_order), dated_rows.filter(is_order)
            )
        )
        batch.merge("site_totals", "day", batch_totals, analysis.add_site_totals)

    facts = lines.selectExpr(
        "clock",
        "epoch_s",
        "site_id",
        """stack(2,
            NULL, seq, site_name, price, quantity,
            order_id, NULL, NULL, NULL, NULL
        ) AS (order_id, seq, site_name, price, quantity)""",
    )
    dedup_keys = [name for name in facts.columns if name not in ("clock", "epoch_s")]
    deduplicated = deduplicate_per_window(facts, DAY, dedup_keys, utc_offset=utc_offset)
    job.for_each_batch("site_totals", deduplicated, merge_site_totals, "update")
    job.run()
    return analysis.format_sales_dashboard(
        job.table("site_totals", SITE_TOTALS_SCHEMA), utc_offset
    )


def site_daily_gmv(
    spark: SparkSession,
    messages: str,
    output: str,
    *,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
    delay: Seconds = DAY,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain sales per site and shop-local day in ``site_totals``, using event time.

    Redelivered messages are deduplicated. Late messages are accepted until ``delay`` after day end.
    """
    job = StreamingJob(spark, output, pace, utc_offset=utc_offset)
    admission = AdmissionPolicy(delay, DAY, utc_offset=utc_offset)
    lines = job.read(
        default_to_raw_source(messages),
        SUB_ORDER,
        SALE_COLUMNS,
        admission,
        needs_seq=True,
    )
    timestamped = lines.withColumn("epoch_s", floor_div("epoch_ms", 1000))
    return _maintain_site_totals(job, job.watermarked(timestamped, delay), utc_offset)


def site_gmv_wall_clock(
    spark: SparkSession,
    messages: str,
    output: str,
    *,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
    dedup_ttl: Seconds = LONG_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain sales per site and shop-local day in ``site_totals``, using processing time.

    Messages redelivered within ``dedup_ttl`` are deduplicated, even across midnight. A retried
    batch keeps its original timestamp.
    """
    job = StreamingJob(spark, output, pace, utc_offset=utc_offset)
    lines = job.read(
        default_to_raw_source(messages), SUB_ORDER, SALE_COLUMNS, needs_seq=True
    )
    timestamped = lines.withColumn("epoch_s", unix_seconds(current_timestamp()))
    deduplicated = job.watermarked(
        timestamped, dedup_ttl
    ).dropDuplicatesWithinWatermark(["seq"])
    return _maintain_site_totals(job, deduplicated, utc_offset)


def top_merchandise(
    spark: SparkSession,
    sub_order: str,
    output: str,
    *,
    top: int = analysis.TOP_N,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
    delay: Seconds = DAY,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain the top products per site and shop-local day in ``best_sellers``.

    Updated totals are ranked against the stored top products. A site's other products are re-read
    only when returns reduce the total of a top product.
    """
    site_keys = ["day", "site_id"]
    product_keys = ["day", "site_id", "merchandise_id"]

    def get_latest_totals(totals: DataFrame) -> DataFrame:
        latest = F.max(struct("sub_order_count", "quantity_sum", "gmv")).alias("newest")
        return (
            totals.groupBy(*product_keys).agg(latest).select(*product_keys, "newest.*")
        )

    def update_best_sellers(batch: MicroBatch) -> None:
        def merge_rankings(stored: DataFrame, _: DataFrame) -> DataFrame:
            stored_top = stored.drop("rank").withColumn("sub_order_count", lit(0))
            previous = stored_top.select(
                *product_keys, col("quantity_sum").alias("before")
            )
            sites_to_rerank = (
                batch.rows.join(previous, product_keys)
                .filter("quantity_sum < before")
                .select(*site_keys)
            )
            candidates = batch.rows.unionByName(stored_top)
            if days := sites_to_rerank.agg(collect_set("day")).first()[0]:
                site_history = history.filter(col("day").isin(days)).join(
                    sites_to_rerank, site_keys, "left_semi"
                )
                candidates = candidates.unionByName(site_history)
            return analysis.best_sellers(get_latest_totals(candidates), top)

        history = batch.logged(batch.rows.schema, get_latest_totals)
        batch.merge(
            "best_sellers",
            "day",
            analysis.best_sellers(batch.rows, top),
            merge_rankings,
        )
        batch.log(batch.rows)

    job = StreamingJob(spark, output, pace, utc_offset=utc_offset, top=top)
    admission = AdmissionPolicy(delay, DAY, utc_offset=utc_offset)
    lines = job.read(
        sub_order, SUB_ORDER, [*SALE_COLUMNS, "merchandise_id"], admission=admission
    )
    totals = aggregate_per_window(
        job.watermarked(analysis.get_valid_order_lines(lines, utc_offset), delay),
        DAY,
        ["day", "site_id", "merchandise_id"],
        *analysis.line_aggregates(),
        utc_offset=utc_offset,
    )
    job.for_each_batch(
        "best_sellers", totals.drop("window", "epoch_s"), update_best_sellers, "update"
    )
    job.run()
    return job.table("best_sellers", BEST_SELLERS_SCHEMA)


def site_daily_gmv_backfill(
    spark: SparkSession,
    sub_order: str,
    output: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Backfill ``site_totals`` for a date range, or all days. Invalid lines go to ``quarantine``."""
    day_range = DayRange(first_day, last_day, utc_offset)
    lines = read_stored(spark, sub_order, SUB_ORDER, SALE_COLUMNS)
    totals = analysis.aggregate_daily_site_totals(
        lines.accepted.filter(day_range.holds("epoch_ms")), utc_offset
    )
    stored_totals, _ = run_concurrently(
        spark,
        lambda: overwrite_day_partitions(totals, f"{output}/site_totals", day_range),
        lambda: overwrite_table(lines.rejected, f"{output}/quarantine/sub_order"),
    )
    return analysis.format_sales_dashboard(stored_totals, utc_offset)
