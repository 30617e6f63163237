"""Tests for customer matching against brute-force results. All personal data is synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_list, sort_array

from lakegrade.domains import CUSTOMER
from lakegrade.operators.components import connected_components
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.identity import assign_master_ids, resolve_identities
from lakegrade.operators.similar_names import find_similar_name_pairs
from tests.support import make_silver_df, collect_sorted_tuples, values


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng, name):
    for _ in range(rng.randrange(3)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", "a", "B", "é", "😀", " "])
            + name[index + rng.randrange(2) :]
        )
    return name.strip() or "a"


@pytest.mark.parametrize("tile_side", [3, 1024])
def test_similar_name_pairs_match_brute_force(spark, tile_side):
    rng = random.Random(3)
    base_names = [
        ("a", "b"),
        ("Anna", "Abab"),
        ("Maria Luisa", "de la Fuente"),
        ("x" * 61, "y"),
        ("long name " * 7, "end"),
    ]
    names = [("a", "b")] * 20
    for first, last in base_names * 12:
        names += [(add_typos(rng, first), last), (first.strip(), add_typos(rng, last))]
    rows = [
        {"first_name": first, "last_name": last, "date_of_birth": "1980-01-01"}
        for first, last in names
    ]

    expected = [
        (id_a, id_b, distance)
        for (id_a, name_a), (id_b, name_b) in combinations(enumerate(names, start=1), 2)
        if name_a != name_b
        and (
            distance := edit_distance(
                " ".join(name_a).lower(), " ".join(name_b).lower()
            )
        )
        <= 2
    ]
    pairs_df = find_similar_name_pairs(make_silver_df(spark, CUSTOMER, rows), tile_side)
    assert (
        collect_sorted_tuples(pairs_df, "row_id_a", "row_id_b", "distance") == expected
    )


def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = random.Random(5).sample(range(-(10**12), 10**12), 500)
    chain = nodes[:300]
    star = nodes[300:400]
    pairs = list(zip(nodes[400::2], nodes[401::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    groups = collect_sorted_tuples(
        labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(members for _, members in groups) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in members for component, members in groups)


def test_identity_resolution_is_transitive_and_ignores_placeholders(spark):
    linked_rows = [
        {"customer_id": "c", "source_entity": "south"},
        {"customer_id": "c", "source_entity": "south", "email": "A@x.example"},
        {"email": "a@x.example", "phone": "555-0100"},
        {"phone": "(555) 0100"},
    ]
    rows = [
        *linked_rows,
        {"customer_id": "c"},
        *[{"phone": "5550101"}] * 10,
        *[{"phone": "5550102"}] * 11,
    ]
    master_ids_df = assign_master_ids(
        resolve_identities(make_silver_df(spark, CUSTOMER, rows))
    )
    assert values(master_ids_df, "master_id") == [1] * 4 + [5] + [6] * 10 + list(
        range(16, 27)
    )
    assert collect_sorted_tuples(
        master_ids_df.filter("row_id = 4"), "group_size", "nb_entities"
    ) == [(4, 2)]
