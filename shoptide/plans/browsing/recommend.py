"""Item recommendations based on each user's view history.

Items are ranked within *groups* (the ``shelf`` column): one per category, ranked by views weighted
by the viewer's loyalty to that category, and one global group, ranked by recency-weighted views.
An item's score for a user is the user's interest in a group times the item's share of that group's
weighted views, taking the maximum across groups.

A user's best unseen items in a group fall within its first ``top`` ranks plus one rank for each
item viewed there. Limiting candidates to that depth keeps the cost linear in the number of views,
with no user-item cross join. The global group fills every list as long as unseen items remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from shoptide.functions.times import HOUR, Seconds
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import OrderedWindow
from shoptide.operators.ranking import top_k
from shoptide.plans.traffic.analysis import views
from shoptide.session import get_shuffle_partitions, limit_task_size
from shoptide.sinks.tables import materialize

TOP_K = 10
HALF_LIFE = 3 * HOUR

_GLOBAL_GROUP = "shop"
# Every user's interest in the global group; a user's category interests sum to about 1.
_GLOBAL_INTEREST = 0.4
# Minimum view weights: for a user with no loyalty to the category, and for a view of any age.
_BASE_VOTE_WEIGHT = 0.02
_STALE_VOTE_WEIGHT = 1e-6
_PLACES_PER_ROW = 1000
# A group's top ranks are hot join keys, so they are salted with one bucket per this many users.
_USERS_PER_LANE = 50_000


def _aggregate_views_by_group(user_behavior: DataFrame, cutoff: int) -> DataFrame:
    groups = array(lit(_GLOBAL_GROUP), concat_ws(" ", lit("category"), "category_id"))
    return (
        views(user_behavior, "user_id", "item_id")
        .filter(col("epoch_s") < cutoff)
        .withColumn("shelf", explode(groups))
        .groupBy("user_id", "shelf", "item_id")
        .agg((cutoff - F.max("epoch_s")).alias("age"))
    )


def _compute_user_interests(user_views: DataFrame) -> DataFrame:
    """Compute the viewed item count (``items``), ``interest`` and ``loyalty`` per user and group."""
    counts = user_views.groupBy("user_id", "shelf").agg(count("*").alias("items"))
    smoothed_total = F.max("items").over(Window.partitionBy("user_id")) + 1
    interest = when(col("shelf") == _GLOBAL_GROUP, _GLOBAL_INTEREST).otherwise(
        col("items") / smoothed_total
    )
    return counts.withColumns(
        {"interest": interest, "loyalty": (col("items") - 1) / smoothed_total}
    )


def _rank_items_by_group(
    user_views: DataFrame, interests: DataFrame, half_life: Seconds
) -> DataFrame:
    """Compute each item's rank (``place``) and ``share`` of the weighted views in each group."""
    recency = F.pow(0.5, col("age") / half_life) + _STALE_VOTE_WEIGHT
    weight = when(col("shelf") == _GLOBAL_GROUP, recency).otherwise(
        col("loyalty") + _BASE_VOTE_WEIGHT
    )
    # Force a sort-merge join: stored interests are so compact that Spark would broadcast millions of rows.
    hinted_interests = interests.hint("merge")
    by_item = lookup_join(
        user_views, hinted_interests, ["user_id", "shelf"], "inner"
    ).groupBy("shelf", "item_id")
    # Exact decimal sums keep ties and ranks deterministic regardless of partitioning.
    weight_sum = F.sum(weight.cast("decimal(8, 6)")).cast("double").alias("votes")
    item_weights = materialize(by_item.agg(weight_sum), "shelves").withColumn(
        "minus_votes", -col("votes")
    )
    ranked_items = (
        OrderedWindow.by(item_weights, ["shelf"], ["minus_votes", "item_id"])
        .with_number("place")
        .rows
    )
    group_totals = item_weights.groupBy("shelf").agg(
        F.sum(col("votes").cast("decimal(24, 6)")).cast("double").alias("total")
    )
    return lookup_join(ranked_items, group_totals, ["shelf"], "inner").selectExpr(
        "shelf", "place", "item_id", "votes / total AS share"
    )


def _generate_candidate_ranks(interests: DataFrame, top: int) -> DataFrame:
    """Generate one row per rank (``place``) that may contain a user's best unseen items.

    Long rank ranges, such as a crawler's, are chunked and spread across partitions to avoid skew.
    """
    max_rank = col("items") + top
    chunk_starts = sequence(lit(1), max_rank, lit(_PLACES_PER_ROW))
    ranks = sequence("start", least(col("start") + _PLACES_PER_ROW - 1, max_rank))
    return (
        interests.withColumn("start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(interests.sparkSession), "user_id", "start")
        .select("user_id", "shelf", "interest", explode(ranks).alias("place"))
    )


def _generate_candidates(
    interests: DataFrame, ranked_items: DataFrame, top: int
) -> DataFrame:
    """Look up the item at each of a user's candidate ranks, using a salted join."""
    bucket_count_expr = expr(f"INT(count(*) DIV {_USERS_PER_LANE}) + 1 AS lanes")
    skewed_groups = broadcast(
        interests.groupBy("shelf").agg(bucket_count_expr).filter("lanes > 1")
    )
    num_buckets = expr(f"IF(place <= {_PLACES_PER_ROW}, coalesce(lanes, 1), 1)")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_groups, "shelf", "left")
            .withColumn("lane", salt)
            .drop("lanes")
        )

    salted_ranks = add_salt(
        _generate_candidate_ranks(interests, top), pmod(F.hash("user_id"), num_buckets)
    )
    salted_items = add_salt(ranked_items, explode(sequence(lit(0), num_buckets - 1)))
    # Use an outer join: Spark underestimates exploded rows and would broadcast them in an inner join.
    return lookup_join(salted_ranks, salted_items, ["shelf", "place", "lane"])


def _select_top_unseen(
    candidates: DataFrame, user_views: DataFrame, top: int
) -> DataFrame:
    seen_items = user_views.filter(col("shelf") == _GLOBAL_GROUP).selectExpr(
        "user_id", "item_id", "true AS is_seen"
    )
    unseen_items = (
        candidates.selectExpr(
            "user_id", "item_id", "interest * share AS score", "false AS is_seen"
        )
        .unionByName(seen_items, allowMissingColumns=True)
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"), bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen AND score IS NOT NULL")
    )
    ranked = top_k(unseen_items, ["user_id"], [desc("score"), "item_id"], top)
    return ranked.select("user_id", "rank", "item_id", "score")


def item_recommendations(
    user_behavior: DataFrame,
    *,
    cutoff: int,
    top: int = TOP_K,
    half_life: Seconds = HALF_LIFE,
) -> DataFrame:
    """Recommend unseen items to each user with a view before ``cutoff`` (Unix seconds).

    Events at or after the cutoff are ignored. ``half_life`` sets the decay of global popularity.
    """
    spark = user_behavior.sparkSession
    # Each view belongs to two groups: its category and the global group.
    with limit_task_size(
        spark, rows=2 * user_behavior.filter(col("epoch_s") < cutoff).count()
    ):
        user_views = materialize(
            _aggregate_views_by_group(user_behavior, cutoff), "seen"
        )
        interests = materialize(_compute_user_interests(user_views), "interests")
        ranked = _rank_items_by_group(user_views, interests, half_life)
    # The candidate ranks and the seen items to exclude add up to several times the view count.
    estimated_rows = interests.agg(F.sum(2 * col("items") + top)).first()[0] or 0
    with limit_task_size(spark, rows=estimated_rows):
        return materialize(
            _select_top_unseen(
                _generate_candidates(interests, ranked, top), user_views, top
            ),
            "chosen",
        )
