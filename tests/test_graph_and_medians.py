"""Test the distributed graph and median algorithms against brute force on adversarial inputs."""

from __future__ import annotations

import statistics
from random import Random

import pyarrow as pa

from cropledger.operators.graph import connected_components, find_earliest_arrivals
from cropledger.operators.medians import compute_medians, value_counts
from tests.builders import values


def table(spark, columns: str, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    nodes = Random(3).sample(range(400), 400)
    path = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    edges_df = table(spark, "high low", [(max(edge), min(edge)) for edge in edges])
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert values(connected_components(edges_df)) == sorted(expected)


def find_all_chain_ends(edges, key, node, day, visited):
    for edge_key, origin, destination, edge_day in edges:
        if (
            (edge_key, origin) == (key, node)
            and edge_day >= day
            and destination not in visited
        ):
            yield destination, edge_day, len(visited)
            yield from find_all_chain_ends(
                edges, key, destination, edge_day, {*visited, destination}
            )


def test_earliest_arrival_and_min_steps_can_come_from_different_paths(spark):
    rng = Random(5)
    edges = [
        ("detour", "s", "c", 9),
        *(
            ("detour", origin, destination, 1)
            for origin, destination in ("sa", "ab", "bc", "cs")
        ),
        ("detour", "c", "d", 2),
        ("detour", "d", "too_early", 1),
    ]
    edges += [
        ("random", *rng.sample("sabcdefg", 2), rng.randrange(6)) for _ in range(25)
    ]
    arrivals_by_node = {}
    for key in ("detour", "random"):
        for node, day, path_length in find_all_chain_ends(edges, key, "s", 0, {"s"}):
            arrivals_by_node.setdefault((key, node), []).append((day, path_length))
    expected = [
        (*node_key, *map(min, zip(*arrivals)))
        for node_key, arrivals in arrivals_by_node.items()
    ]

    arrivals_df = find_earliest_arrivals(
        table(spark, "key origin destination day", edges), "s", ["key"]
    )
    assert ("detour", "c", 1, 1) in expected and ("detour", "d", 2, 4) in expected
    assert values(arrivals_df, "key node first_reached min_steps") == sorted(expected)


def test_medians_are_exact_across_bucket_boundaries(spark):
    rng = Random(9)
    groups = {
        size: [rng.randint(-30, 30) for _ in range(size)] for size in range(1, 40)
    }
    groups |= {100: [-1000, 1000], 101: [7] * 500 + [8] * 500, 102: [0] * 9}
    df = table(spark, "key x", [(key, x) for key, xs in groups.items() for x in xs])
    medians_df = compute_medians(value_counts(df, ["key"], "x"), ["key"], band_width=8)
    assert values(medians_df, "key size lower_median upper_median") == [
        (key, len(xs), statistics.median_low(xs), statistics.median_high(xs))
        for key, xs in groups.items()
    ]
