"""Jobs that count the shop's page views and visitors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    unix_seconds,
)

from shoptide.functions.times import (
    HOUR,
    SHOP_UTC_OFFSET,
    Seconds,
    epoch_to_date,
    window_end,
)
from shoptide.operators.bloom import FILTER_SCHEMA, DatedBloomFilter
from shoptide.operators.joins import lookup_join
from shoptide.plans.traffic import analysis
from shoptide.plans.traffic.analysis import (
    BITMAP_BITS,
    BITMAP_SEED,
    SKETCH_PRECISION,
    views,
)
from shoptide.sinks.days import DayRange, overwrite_day_partitions
from shoptide.sinks.tables import append_batch, materialize, read_table
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import (
    UNTIL_CAUGHT_UP,
    LONG_WAIT_SECONDS,
    SHORT_WAIT_SECONDS,
    Pace,
)
from shoptide.streaming.stateful import (
    deduplicate_per_window,
    aggregate_per_window,
    upsert_windows,
)

PAGE_VIEWS_SCHEMA = "window_end timestamp, pv bigint"
VISITORS_SCHEMA = "window_end timestamp, uv bigint"
ESTIMATES_SCHEMA = "window_end timestamp, pv bigint, uv bigint"
ARRIVALS_SCHEMA = "window_end timestamp, user_id bigint, seq bigint, uv bigint"


def _read_watermarked_views(
    job: StreamingJob,
    user_behavior: str,
    size: Seconds,
    delay: Seconds,
    *required_columns: str,
    **options,
) -> DataFrame:
    admission = AdmissionPolicy(delay, size, wanted=analysis.IS_VIEW)
    events = job.read(
        user_behavior, USER_BEHAVIOR, required_columns, admission=admission, **options
    )
    return job.watermarked(views(events), delay)


def page_views(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = HOUR,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each closed window's page view count to ``page_views``."""
    job = StreamingJob(spark, output, pace, size=size)
    events = _read_watermarked_views(job, user_behavior, size, delay)
    counts = aggregate_per_window(events, size, [], count("*").alias("pv"))
    job.append("page_views", counts.select(window_end(size), "pv"))
    job.run()
    return job.table("page_views", PAGE_VIEWS_SCHEMA)


def unique_visitors(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = HOUR,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each closed window's exact unique visitor count to ``visitors``."""
    job = StreamingJob(spark, output, pace, size=size)
    events = _read_watermarked_views(job, user_behavior, size, delay, "user_id")
    visitors = aggregate_per_window(events, size, ["user_id"], count("*"))
    counts = visitors.groupBy("window", "epoch_s").agg(count("*").alias("uv"))
    job.append("visitors", counts.select(window_end(size), "uv"))
    job.run()
    return job.table("visitors", VISITORS_SCHEMA)


def unique_visitors_bitmap(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain ``visitors`` using one bitmap per window, without storing user IDs.

    The bitmaps never expire, so arbitrarily late views are counted. Each batch stores only its
    newly set bits and increments the visitor count by their number.
    """
    word_keys = ["end_s", "word"]

    def merge_bitmaps(words: DataFrame) -> DataFrame:
        return words.groupBy(*word_keys).agg(bit_or("bits").alias("bits"))

    def sum_visitor_counts(stored: DataFrame, increments: DataFrame) -> DataFrame:
        per_window = stored.unionByName(increments).groupBy("period", "window_end")
        return per_window.agg(F.sum("uv").alias("uv"))

    def update_visitor_counts(batch: MicroBatch) -> None:
        window_ends = batch.rows.agg(collect_set("end_s")).first()[0]
        bitmaps = batch.logged(batch.rows.schema, merge_bitmaps).filter(
            col("end_s").isin(window_ends)
        )
        stored_bits = merge_bitmaps(
            bitmaps.join(batch.rows, word_keys, "left_semi")
        ).toDF(*word_keys, "known")
        joined = batch.rows.join(stored_bits, word_keys, "left")
        new_bits = joined.selectExpr(
            *word_keys, "bits & ~coalesce(known, 0) AS bits"
        ).filter("bits != 0")
        batch.log(batch.hold(new_bits))
        upsert_windows(
            batch,
            "visitors",
            analysis.count_set_bits(new_bits),
            combine=sum_visitor_counts,
        )

    def build_bitmaps(visits: DataFrame) -> DataFrame:
        return analysis.build_visitor_bitmaps(visits, size, bits, seed)

    job = StreamingJob(spark, output, pace, size=size, bits=bits, seed=seed)
    events = views(job.read(user_behavior, USER_BEHAVIOR, ["user_id"]))
    job.for_each_batch(
        "visitors",
        events.select("epoch_s", "user_id"),
        update_visitor_counts,
        condense=build_bitmaps,
    )
    job.run()
    return job.table("visitors", VISITORS_SCHEMA)


def unique_visitors_approx(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = HOUR,
    precision: int = SKETCH_PRECISION,
    delay: Seconds = LONG_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain unique visitor ``estimates``, using one small sketch per window as state."""
    job = StreamingJob(spark, output, pace, size=size, precision=precision)
    events = _read_watermarked_views(job, user_behavior, size, delay, "user_id")
    metrics = aggregate_per_window(
        events, size, [], *analysis.visitor_estimate_aggregates(precision)
    )

    def upsert_estimates(batch: MicroBatch) -> None:
        upsert_windows(batch, "estimates", batch.rows)

    job.for_each_batch(
        "estimates",
        metrics.select(window_end(size), "pv", "uv"),
        upsert_estimates,
        "update",
    )
    job.run()
    return job.table("estimates", ESTIMATES_SCHEMA)


def unique_visitors_running(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = HOUR,
    delay: Seconds = LONG_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append the running visitor count to ``arrivals`` on each user's first view in a window."""

    def append_running_counts(batch: MicroBatch) -> None:
        batch_counts = batch.rows.groupBy("epoch_s").agg(count("*").alias("visitors"))
        previous_counts = batch.carried(batch_counts.schema)
        numbered_views = lookup_join(
            analysis.number_first_views(batch.rows), previous_counts, ["epoch_s"]
        )
        running_count = col("uv") + coalesce("visitors", lit(0))
        batch.append(
            arrivals=numbered_views.select(
                window_end(size), "user_id", "seq", running_count.alias("uv")
            )
        )
        per_window = previous_counts.unionByName(batch_counts).groupBy("epoch_s")
        batch.carry(per_window.agg(F.sum("visitors").alias("visitors")))

    job = StreamingJob(spark, output, pace, size=size)
    events = _read_watermarked_views(
        job, user_behavior, size, delay, "user_id", needs_seq=True
    )
    first_views = deduplicate_per_window(
        events, size, ["user_id"], F.min("seq").alias("seq")
    )
    job.for_each_batch("arrivals", first_views, append_running_counts, "update")
    job.run()
    return job.table("arrivals", ARRIVALS_SCHEMA)


def visitor_rollup_approx(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    precision: int = SKETCH_PRECISION,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Store hourly visitor sketches per category in ``summaries``, and roll them up by day.

    Summaries are recomputed for the given date range, or for all days in the input. The result
    covers every stored day without re-reading its events.
    """
    if utc_offset % HOUR:
        raise ValueError(
            "hourly summaries only add up to days that start on a whole hour"
        )
    day_range = DayRange(first_day, last_day, utc_offset)
    events = read_stored(spark, user_behavior, USER_BEHAVIOR).accepted.filter(
        day_range.holds("epoch_s")
    )
    summaries = analysis.build_visitor_summaries(events, precision=precision)
    dated_summaries = summaries.select(
        epoch_to_date(unix_seconds("window_end") - HOUR, utc_offset), "*"
    )
    return analysis.roll_up_visitors(
        overwrite_day_partitions(dated_summaries, f"{output}/summaries", day_range)
    )


def new_visitors_approx(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Write daily first-time visitor counts to ``days``, using the Bloom filter stored in ``seen``.

    The filter stores no user IDs and lets each run read only its own days. It has no false
    negatives, but misclassifies a few new users per thousand as returning. If a date range is given,
    visitors from outside it are added to the filter without changing the metrics for their days.
    """
    events = read_stored(spark, user_behavior, USER_BEHAVIOR).accepted
    user_count = (
        views(events, "user_id").agg(approx_count_distinct("user_id")).first()[0]
    )
    bloom_filter = DatedBloomFilter(
        read_table(spark, f"{output}/seen", FILTER_SCHEMA), "user_id", user_count
    )
    visits = materialize(
        bloom_filter.mark_new(analysis.get_distinct_visitor_days(events, utc_offset)),
        "visits",
    )
    append_batch(bloom_filter.additions(visits.filter("is_new")), f"{output}/seen")
    metrics = visits.groupBy("day").agg(
        count("*").alias("uv"), count_if("is_new").alias("new_visitors")
    )
    return overwrite_day_partitions(
        metrics, f"{output}/days", DayRange(first_day, last_day, utc_offset)
    )
