"""Tests for iterative graph operators on worst-case graph topologies."""

import re
from collections import defaultdict

import pytest

from shoptide.operators.graphs import connected_components, find_k_core, page_rank
from shoptide.sinks.snapshots import SnapshotStore
from tests import brute_force
from tests.helpers import assert_rows, create_df, get_physical_plan, collect_rows

EDGES_SCHEMA = "source bigint, target bigint"


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 901)] * 2
    )
    components = defaultdict(set)
    for node, label in collect_rows(
        connected_components(create_df(spark, EDGES_SCHEMA, [*edges, (950, 950)]))
    ):
        components[label].add(node)
    assert sorted(components.values(), key=min) == sorted(
        brute_force.components(edges), key=min
    )


def test_k_core_edge_removal_cascades(spark):
    core_edges = [(user, ad) for user in (1, 2) for ad in (1, 2)]
    chain_edges = [(2, 3), (3, 3), (3, 4), (4, 4), (4, 5), (5, 5)]
    edges_df = create_df(spark, EDGES_SCHEMA, core_edges + chain_edges)
    assert_rows(find_k_core(edges_df, {"source": 2, "target": 2}), core_edges)
    assert_rows(find_k_core(edges_df, {"source": 3, "target": 2}), [])


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_page_rank_handles_dangling_and_unreachable_nodes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "shoptide.operators.graphs._MOST_BROADCAST_NODES", broadcast_limit
    )
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (2, 4, 5), (5, 1, 1)]
    scores = dict(
        collect_rows(
            page_rank(create_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges), 0.7, 3)
        )
    )
    assert scores == pytest.approx(brute_force.page_rank(edges, 0.7, 3), abs=1e-11)


def test_page_rank_broadcast_limit_is_cumulative_across_iterations(spark, monkeypatch):
    def record_join_and_save(self, version, df):
        join_strategies.append(re.search(r"\w+Join", get_physical_plan(df)).group())
        return original_save(self, version, df)

    join_strategies = []
    original_save = SnapshotStore.save
    monkeypatch.setattr(SnapshotStore, "save", record_join_and_save)
    monkeypatch.setattr("shoptide.operators.graphs._MOST_BROADCAST_NODES", 8)
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1)]
    scores = dict(
        collect_rows(
            page_rank(create_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges), 0.7, 3)
        )
    )
    assert scores == pytest.approx(brute_force.page_rank(edges, 0.7, 3), abs=1e-11)
    assert join_strategies == ["ShuffledHashJoin"] * 3


def test_page_rank_with_high_degree_node_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr("shoptide.operators.graphs._MOST_BROADCAST_NODES", 0)
    monkeypatch.setattr("shoptide.operators.graphs._EDGES_PER_PIECE", 4)
    edges = [(0, n, n) for n in range(1, 30)] + [(n, 0, 1) for n in range(20, 40)]
    scores = dict(
        collect_rows(
            page_rank(
                create_df(spark, f"{EDGES_SCHEMA}, weight bigint", edges), 0.85, 3
            )
        )
    )
    assert scores == pytest.approx(brute_force.page_rank(edges, 0.85, 3), abs=1e-11)


def test_empty_graph_returns_no_rows(spark):
    assert_rows(connected_components(create_df(spark, EDGES_SCHEMA, [])), [])
    assert_rows(
        page_rank(create_df(spark, f"{EDGES_SCHEMA}, weight bigint", []), 0.85, 20), []
    )
