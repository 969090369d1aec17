"""Compare queries and the batch equivalents of streaming jobs with their reference SQL."""

import pytest

from shoptide import catalog
from shoptide.plans.definitions import has_sql_definition
from shoptide.sources.feeds import FEEDS, REQUEST
from shoptide.sources.inputs import read_stored, table_path
from tests.helpers import assert_matches_reference_sql, get_physical_plan
from tests.streaming.test_resume import LIVE_JOBS

QUERIES = {
    name: query
    for name, query in catalog.discover_queries().items()
    if has_sql_definition(name)
}

# These jobs count clicks in arrival order when streaming, but in event-time order in batch.
_DIFFERENT_ORDER_JOBS = {"ad_blacklist", "ad_clicks_by_province"}
BATCH_EQUIVALENTS = {
    name: analysis
    for name, analysis in catalog.discover_analyses().items()
    if name in LIVE_JOBS and name not in _DIFFERENT_ORDER_JOBS
}


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_reference_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "hot_items",
        "hot_pages",
        "ad_blacklist",
        "login_alerts_backfill",
        "order_pay_status",
        "tx_reconcile",
        "site_daily_gmv",
        "ingest_user_behavior",
    ],
)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_reference_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


def _read_input(spark, data_dir, query_name, feed):
    source = table_path(data_dir, feed.name)
    if feed == REQUEST:
        source = f"raw:{table_path(data_dir, 'access_log')}"
    elif query_name == "site_daily_gmv":
        message_source = f"raw:{table_path(data_dir, 'sub_order_message')}"
        return read_stored(spark, message_source, feed).accepted.distinct()
    return read_stored(spark, source, feed).accepted


@pytest.mark.parametrize("name", BATCH_EQUIVALENTS)
def test_batch_equivalent_matches_sql_and_avoids_expensive_operators(
    spark, awkward_dir, name
):
    feeds = [
        FEEDS[feed]
        for feed in catalog.get_positional_parameters(BATCH_EQUIVALENTS[name])
    ]
    result_df = BATCH_EQUIVALENTS[name](
        *[_read_input(spark, awkward_dir, name, feed) for feed in feeds]
    )
    assert_matches_reference_sql(result_df, name, awkward_dir)
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in get_physical_plan(result_df)
