"""Browsing queries that run with default settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.browsing import analysis, jobs
from shoptide.plans.holdout import CUTOFF
from shoptide.session import new_work_dir
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "user_behavior"), new_work_dir(spark, "browsing")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, using a 30-minute inactivity gap."""
    return jobs.visitor_sessions(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items added to a cart and not purchased within an hour."""
    return jobs.abandoned_carts(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, add-to-cart and purchase funnel per category."""
    return analysis.purchase_funnel(load(spark, data_dir, USER_BEHAVIOR))


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items most often viewed directly after each item."""
    return analysis.next_viewed_items(load(spark, data_dir, USER_BEHAVIOR))


def item_view_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items with PageRank over the view transition graph."""
    return analysis.item_view_rank(load(spark, data_dir, USER_BEHAVIOR))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user, based on the views before the cutoff."""
    return jobs.item_recommendations(
        spark, *_get_job_paths(spark, data_dir), cutoff=CUTOFF
    )


def shopper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per user from browsing, ad clicks, logins and orders."""
    tables = "user_behavior", "ad_click", "login_event", "sub_order"
    input_paths = [table_path(data_dir, table) for table in tables]
    return jobs.shopper_profile(spark, *input_paths, new_work_dir(spark, "profiles"))
