"""Compare iterative graph queries with brute-force reference implementations."""

from collections import Counter

import pytest

from shoptide.plans.ads.queries import click_fraud_core
from shoptide.plans.browsing.queries import item_view_rank
from shoptide.plans.logins import analysis as logins
from shoptide.plans.logins.queries import login_attack_clusters
from tests import brute_force
from tests.helpers import assert_rows, create_df, numbered, collect_rows, fetch_sql_rows


def test_item_view_rank(spark, awkward_dir):
    expected = brute_force.page_rank(
        fetch_sql_rows(awkward_dir, "{{item_moves}}"), 0.85, 20
    )
    scores = dict(collect_rows(item_view_rank(spark, awkward_dir)))
    assert scores == pytest.approx(expected, abs=1e-11)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_click_fraud_core(spark, request, data):
    data_dir = request.getfixturevalue(data)
    counts_sql = """
        SELECT user_id, ad_id, count(*) AS n FROM ({{numbered_clicks}}) GROUP BY ALL HAVING n >= 3
    """
    clicks = {row[:2]: row[2] for row in fetch_sql_rows(data_dir, counts_sql)}
    k_core = brute_force.core(clicks, 3)
    assert k_core
    user_degree = Counter(user for user, _ in k_core)
    ad_degree = Counter(ad for _, ad in k_core)
    expected = [
        (user, ad, clicks[user, ad], user_degree[user], ad_degree[ad])
        for user, ad in k_core
    ]
    assert_rows(click_fraud_core(spark, data_dir), expected)


def test_attack_clusters(spark, sample_dir):
    edges_sql = """
        SELECT user_id, ip FROM login_event
        WHERE event_type = 'fail' AND user_id IS NOT NULL AND ip NOT IN ('', 'unknown')
        EXCEPT SELECT user_id, ip FROM login_event WHERE event_type = 'success'"""
    expected = []
    for cluster in brute_force.components(fetch_sql_rows(sample_dir, edges_sql)):
        users = [node for node in cluster if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(cluster) - len(users)) for user in users
        ]
    assert_rows(login_attack_clusters(spark, sample_dir), expected)


def test_attack_clusters_exclude_user_ip_pairs_with_successful_login(spark):
    chain = [
        (3, "a", "fail", 1),
        (2, "a", "fail", None),
        (2, "b", "fail", 1),
        (-1, "b", "fail", 1),
    ]
    with_success = [
        (4, "a", "fail", 1),
        (4, "a", "success", 2),
        (4, "c", "fail", 1),
        (4, "c", "fail", 1),
    ]
    invalid_ips = [(5, ip, "fail", 1) for ip in ("", "unknown", None)]
    ignored = [(6, "a", "FAIL", 1), (None, "a", "fail", 1)]
    events_df = create_df(
        spark, "login_event", numbered(chain + with_success + invalid_ips + ignored)
    )
    expected = [(-1, -1, 3, 2), (2, -1, 3, 2), (3, -1, 3, 2), (4, 4, 1, 1)]
    assert_rows(logins.login_attack_clusters(events_df), expected)
