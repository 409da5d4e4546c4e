"""Identity resolution tests. All names and contact details are synthetic."""

import random

import pytest

from reelmart.identity import queries
from reelmart.identity.duplicates import find_duplicate_groups
from reelmart.identity.similar_names import suggest_matches
from tests.compare import collect_sorted
from tests.tables import parse_timestamp, make_source_df


def make_account(customer_id, name, **extra_fields):
    first, _, last = name.partition(" ")
    return {
        "customer_id": customer_id,
        "first_name": first,
        "last_name": last,
        **extra_fields,
    }


def matches(spark, accounts, updates=(), **options):
    customer_df = make_source_df(spark, "rental_customer", accounts)
    matches_df = suggest_matches(
        customer_df, make_source_df(spark, "customer_update", list(updates)), **options
    )
    return collect_sorted(matches_df.select("customer_key", "match_key", "match_kind"))


def test_accounts_are_linked_transitively_by_email_and_phone(spark):
    accounts = [
        make_account(4, "A A", email="one@test.example"),
        make_account(3, "B B", email=" ONE@test.example", phone="555-0100"),
        make_account(2, "C C", phone="(555) 0100"),
        make_account(1, "C C", email="none", phone="none"),
        make_account(0, "C C", email="none", phone="none"),
    ]
    groups_df = find_duplicate_groups(
        make_source_df(spark, "rental_customer", accounts)
    )
    assert collect_sorted(groups_df) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
    ]


def test_suggests_only_supported_name_variations(spark):
    accounts = [
        make_account(1, "Marta Sokolov", email="marta@test.example"),
        make_account(2, "МАРТА Соколов"),
        make_account(3, "Sokolov Márta"),
        make_account(4, "Mirta Sokolov"),
        make_account(5, "Marta Sokloov"),
        make_account(6, "Marta Soolov"),
        make_account(7, "Marta Sokolovna"),
        make_account(8, "Mirta Sakolow"),
        make_account(9, "Marta Sokolov", email="MARTA@test.example"),
        make_account(10, "Marta "),
        make_account(11, "Marta "),
        make_account(12, "Renamed Since"),
        make_account(13, "Al Berg"),
        make_account(14, "Ed Berg"),
    ]
    previous_version = make_account(
        12, "Marta Sokolov", change_id=1, last_update=parse_timestamp("2020-01-01")
    )
    assert matches(spark, accounts, [previous_version]) == [
        (2, 1, "same_name"),
        (3, 1, "same_name"),
        (4, 1, "typo"),
        (5, 1, "typo"),
        (6, 1, "typo"),
        (7, 1, "ending"),
        (12, 1, "same_name"),
    ]


def test_short_and_incomplete_names_match_subject_to_min_similarity(spark):
    names = ["Ann Lee", "Anne Lee", "Al Wu", "El Wu", "Madonna", "Madonna", "Madona"]
    accounts = [make_account(i, name) for i, name in enumerate(names)]
    accounts[5]["last_name"] = None
    assert matches(spark, accounts) == [(1, 0, "typo")]
    assert matches(spark, accounts, min_similarity=0.4) == [
        (1, 0, "typo"),
        (3, 2, "typo"),
        (5, 4, "same_name"),
        (6, 4, "typo"),
    ]


def test_common_name_yields_one_suggestion_per_account(spark):
    actual = matches(spark, [make_account(i, "Walk Inside") for i in range(3000)])
    assert actual == [(i, 0, "same_name") for i in range(1, 3000)]


def test_long_names_are_compared_without_truncation(spark):
    prefix = "ab" * 10_000
    names = [f"Ann {prefix}cdefgh", f"Ann {prefix}cdefgx", f"Ann {prefix}uvwxyz"]
    assert matches(spark, [make_account(i, name) for i, name in enumerate(names)]) == [
        (1, 0, "typo")
    ]


def test_suggestions_yield_same_connected_components_as_brute_force(spark):
    rng = random.Random(6)
    words = sorted(
        {"".join(rng.choices("abcd", k=rng.randint(3, 7))) for _ in range(130)}
    )

    def is_similar(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) < len(b):
            deletions = {b[:i] + b[i + 1 :] for i in range(len(b))}
            return a in deletions or b.startswith(a)
        transpositions = {
            b[:i] + b[i + 1] + b[i] + b[i + 2 :] for i in range(len(b) - 1)
        }
        return a in transpositions or sum(x != y for x, y in zip(a, b)) == 1

    def find_connected_components(edges):
        components = {i: frozenset([i]) for i in range(len(words))}
        for a, b in edges:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        return set(components.values())

    similar_pairs = {
        (i, j)
        for i in range(len(words))
        for j in range(i)
        if is_similar(words[i], words[j])
    }
    accounts = [make_account(i, f"X {word}") for i, word in enumerate(words)]
    suggested_pairs = {row[:2] for row in matches(spark, accounts, min_similarity=0.0)}
    assert suggested_pairs <= similar_pairs
    assert find_connected_components(suggested_pairs) == find_connected_components(
        similar_pairs
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_each_pair_is_suggested_once(spark, request, tables):
    suggestions = queries.customer_fuzzy_match(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert len({(row.customer_key, row.match_key) for row in suggestions}) == len(
        suggestions
    )
    assert all(
        row.match_key < row.customer_key and 0 < row.similarity <= 1
        for row in suggestions
    )
