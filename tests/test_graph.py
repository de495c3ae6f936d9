"""Tests graph and matching operators against brute force on inputs that stress their optimizations."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations, pairwise, product
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

from sparkledger.operators import pairing
from sparkledger.operators.components import connected_components
from sparkledger.operators.graph import page_rank, temporal_reach
from sparkledger.operators.rings import find_temporal_triangles
from sparkledger.operators.similarity import pairs_within_one_edit
from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(pairing, "TILE_ROWS", 3)


@pytest.mark.parametrize("block_edges", [1, 40])
def test_connected_components_of_chain_star_and_isolated_vertex(
    spark, scratch, block_edges
):
    chain = Random(1).sample(range(200), 200)
    edges = [*pairwise(chain), *[(leaf, 250) for leaf in range(200, 300)]]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint")

    components_df = connected_components(
        spark.range(301), edges_df, scratch, block_edges
    )
    groups = {}
    for vertex, label in collect_sorted_rows(components_df):
        groups.setdefault(label, []).append(vertex)
    assert sorted(groups.values()) == [list(range(200)), list(range(200, 300)), [300]]


def test_page_rank_with_salted_hub_and_dangling_vertices(spark, scratch):
    rng = np.random.default_rng(2)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[0, 1:], weights[1:10, 0], weights[20:] = 1.0, 3.0, 0.0
    edges = [
        (int(src), int(dst), float(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]

    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(30, 1 / 30) for row in weights]
    )
    scores = np.full(30, 1 / 30)
    for _ in range(4):
        scores = 0.15 / 30 + 0.85 * scores @ transition_matrix

    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    ranks_df = page_rank(spark.range(30), edges_df, scratch, iterations=4, lane_edges=4)
    assert_same_rows(collect_sorted_rows(ranks_df), enumerate(scores.tolist()))
    assert len(list(Path(urlparse(scratch.new_path()).path).parent.glob("step-*"))) == 3


@pytest.mark.parametrize("range_edges", [1, 3, 100])
def test_temporal_reach_tracks_earliest_arrival_and_min_hops_independently(
    spark, scratch, range_edges
):
    edges = [
        (0, 1, 50),
        (0, 2, 1),
        (2, 3, 2),
        (3, 1, 3),
        (1, 4, 10),
        (4, 5, 10),
        (4, 0, 11),
    ]
    edges += [(4, 6, 12), (1, 6, 60)]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, time int")
    reachable_df = temporal_reach(spark.range(1), edges_df, scratch, range_edges)
    assert collect_sorted_rows(reachable_df) == [
        (1, 3, 1),
        (2, 1, 1),
        (3, 2, 2),
        (4, 10, 4),
        (6, 12, 2),
    ]


def test_temporal_reach_traverses_long_chain_with_bounded_writes(
    spark, scratch, rows_written
):
    chain_df = spark.range(100_000).selectExpr(
        "id AS src", "id + 1 AS dst", "id AS time"
    )
    reachable = collect_sorted_rows(
        temporal_reach(spark.range(1), chain_df, scratch, range_edges=20_000)
    )
    assert reachable == [(step + 1, step, step + 1) for step in range(100_000)]
    assert sum(rows_written) < 6 * 100_000


def test_long_chain_forms_single_component(spark, scratch):
    chain_df = spark.range(100_000).selectExpr("id AS src", "id + 1 AS dst")
    components_df = connected_components(
        spark.range(100_001), chain_df, scratch, block_edges=20_000
    )
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (100_001,)
    ]


def test_temporal_reach_across_many_ranges_with_tied_timestamps(spark, scratch):
    rng = Random(5)
    edges = [(*rng.sample(range(40), 2), rng.randrange(12)) for _ in range(200)]
    expected, frontier, hops = {}, {(0, -1), (1, -1)}, 0
    while frontier := {
        (dst, t)
        for src, dst, t in edges
        for v, arrival in frontier
        if src == v and t > arrival
    }:
        hops += 1
        for vertex, time in frontier:
            earliest_arrival, min_hops = expected.get(vertex, (time, hops))
            expected[vertex] = min(earliest_arrival, time), min_hops
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, time int")
    reachable_df = temporal_reach(spark.range(2), edges_df, scratch, range_edges=25)
    assert collect_sorted_rows(reachable_df) == sorted(
        (key, *metrics) for key, metrics in expected.items() if key > 1
    )


def test_temporal_triangles_in_dense_graph_match_brute_force(
    spark, scratch, small_tiles
):
    rng = Random(3)
    edges = [(n, *rng.sample(range(4), 2), rng.randrange(0, 72, 4)) for n in range(130)]
    expected = [
        (a[0], b[0], c[0])
        for a, b, c in product(edges, repeat=3)
        if a[3] < b[3] < c[3] <= a[3] + 24 and (a[2], b[2], c[2]) == (b[1], c[1], a[1])
    ]
    timestamped_edges = [(*edge[:3], timestamp_at(hours=edge[3])) for edge in edges]
    edges_df = spark.createDataFrame(
        timestamped_edges, "id int, src bigint, dst bigint, time timestamp_ntz"
    )
    triangles_df = find_temporal_triangles(edges_df, timedelta(hours=24), scratch)
    edge_ids_df = triangles_df.select("first.id", "second.id", "third.id").toDF(
        "a", "b", "c"
    )
    assert len(expected) > 100
    assert_same_rows(collect_sorted_rows(edge_ids_df), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def test_pairs_within_one_edit_match_brute_force(spark, scratch, small_tiles):
    rng = Random(4)
    names = ["".join(rng.choices("aé😀", k=rng.randint(1, 4))) for _ in range(120)]
    names += ["aé"] * 60 + ["a" * 3000, "a" * 2999, "a" * 2999 + "é"] * 2
    rows = [(key, name, key % 2) for key, name in enumerate(names)]

    def compute_distance(left: str, right: str) -> int:
        prefix_len = min(len(name) - len(name.lstrip("a")) for name in (left, right))
        return (
            2
            if abs(len(left) - len(right)) > 1
            else edit_distance(left[prefix_len:], right[prefix_len:])
        )

    pairs = [
        (a[0], b[0], compute_distance(a[1], b[1]))
        for a, b in combinations(rows, 2)
        if a[2] == b[2]
    ]
    names_df = spark.createDataFrame(rows, "id bigint, name string, block int")
    matches_df = pairs_within_one_edit(names_df, "id", "name", ["block"], scratch)
    assert_same_rows(
        collect_sorted_rows(matches_df), [pair for pair in pairs if pair[2] <= 1]
    )


def test_fuzzy_matching_scales_linearly_with_name_length(spark, scratch):
    """An algorithm that is quadratic in name length would take hours on these inputs."""
    name = "".join(Random(6).choices("abé", k=300_000))
    rows = [
        (1, name),
        (2, name[:1000] + name[1001:]),
        (3, name[:-1] + "x"),
        (4, "x" + name + "x"),
    ]
    names_df = spark.createDataFrame(rows, "id bigint, name string")
    matches_df = pairs_within_one_edit(names_df, "id", "name", [], scratch)
    assert collect_sorted_rows(matches_df) == [(1, 2, 1), (1, 3, 1)]
