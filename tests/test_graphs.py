"""Test root finding, connected components and name clustering against brute force on synthetic data."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from staylake.operators.graphs import connected_components, find_roots
from staylake.operators.hotel_names import cluster_hotel_names
from staylake.plans.audits import hotel_name_clusters
from staylake.plans.revenue import canonical_hotel_revenue
from tests.extracts import booking
from tests.helpers import assert_same_rows, collect_multiset, bookings, run_sql


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def are_linked(a, b):
    def normalize(name):
        return "".join(
            c.lower() if c.isascii() else c for c in name if c not in " \xa0"
        )

    shorter, longer = sorted((normalize(a), normalize(b)), key=len)
    if shorter == longer or len(shorter) < 8:
        return shorter == longer
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_clusters(rows):
    counts_by_place = defaultdict(Counter)
    for row in rows:
        if row["place"] is not None and row["hotel_name"] is not None:
            counts_by_place[row["place"]][row["hotel_name"]] += 1
    expected = Counter()
    for place, counts in counts_by_place.items():
        edges = [
            pair for pair in itertools.combinations(counts, 2) if are_linked(*pair)
        ]
        for name, cluster in find_connected_components(counts, edges).items():
            expected[
                place, name, max(sorted(cluster), key=counts.get), len(cluster)
            ] += 1
    return expected


def test_find_roots_handles_long_chains_cycles_and_high_fan_out(spark):
    parents = {node: node - 1 for node in range(1, 131)} | dict.fromkeys(
        range(1000, 1300), 64
    )
    expected = Counter((n, 0, n if n < 1000 else 65) for n in parents)
    cyclic_parents = {-1: -1, -2: -3, -3: -4, -4: -2} | {
        node: node + 1 for node in range(-400, -4)
    }
    expected.update((node, None, None) for node in cyclic_parents)
    edges = parents | cyclic_parents
    table = pa.table({"node": list(edges), "parent": list(edges.values())})
    assert collect_multiset(find_roots(spark.createDataFrame(table))) == expected


def test_connected_components_on_long_shuffled_path_and_random_graph(spark):
    rng = random.Random(5)
    edges = list(itertools.pairwise(rng.sample(range(1000, 1100), 100)))
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    table = pa.table(dict(zip("ab", zip(*edges))))
    assert collect_multiset(
        connected_components(spark.createDataFrame(table))
    ) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_clusters_names_within_one_edit_at_any_position(spark):
    rng = random.Random(2)
    base = "Hotel " + "ab🌴" * 1000
    names = ["".join(rng.choices("aaabA🌴 ", k=rng.randint(7, 11))) for _ in range(400)]
    names += [
        base,
        base + "x",
        "x" + base,
        base[:-1] + "y",
        base[:1500] + base[1501:],
        base + "xyz",
    ]
    names += [
        "Pousada",
        "Pousado",
        "Pousadas",
        "Pousados",
        "POU\xa0SADA",
        "",
        " ",
        "Água",
        "água",
    ]
    names += ["Hotel Mar ab", "Hotel Mar ba", None, *rng.choices(names, k=100)]
    rows = [booking(hotel_name=name) for name in names]
    rows += [
        booking(hotel_name=name, place=rng.choice(["", None])) for name in names[:150]
    ]
    assert collect_multiset(cluster_hotel_names(bookings(*rows))) == expected_clusters(
        rows
    )


@pytest.mark.parametrize("extract", ["odd_extract", "medium_extract"])
def test_hotel_name_clusters_match_brute_force(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    rows = run_sql(data_dir, "SELECT place, hotel_name FROM bookings").to_pylist()
    assert collect_multiset(hotel_name_clusters(spark, data_dir)) == expected_clusters(
        rows
    )


@pytest.mark.parametrize("extract", ["odd_extract", "small_extract"])
def test_revenue_is_aggregated_by_canonical_name(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    rows = run_sql(data_dir, "SELECT place, hotel_name FROM bookings").to_pylist()
    clusters = pa.table(
        dict(
            zip(
                ["place", "hotel_name", "canonical_name"], zip(*expected_clusters(rows))
            )
        )
    )
    sql = """
        SELECT place, canonical_name, date_trunc('month', booking_date)::DATE AS month_start,
               count(*) AS row_count, sum(total::DOUBLE) AS total,
               coalesce(sum(total::DOUBLE) FILTER (hotel_name <> canonical_name), 0) AS misspelt_total
        FROM bookings JOIN clusters USING (place, hotel_name) GROUP BY ALL"""
    expected = run_sql(data_dir, sql, clusters=clusters)
    assert_same_rows(canonical_hotel_revenue(spark, data_dir).toArrow(), expected)
