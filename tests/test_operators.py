import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from reelmart.operators import columns, running
from reelmart.operators.as_of import as_of_join
from reelmart.operators.changes import diff_snapshots
from reelmart.operators.co_occurrence import find_frequent_pairs
from reelmart.operators.components import connected_components
from reelmart.operators.joins import latest_per_key
from reelmart.operators.quantiles import exact_percentiles, with_rank_bands
from reelmart.operators.sql import sql_over_frames
from reelmart.scratch import materialize
from tests.compare import sort_rows, collect_sorted
from tests.tables import make_df


def test_rename_preserves_order_and_rejects_missing_or_conflicting_names(spark):
    df = make_df(spark, [(1, 2)], "ID int, other int")
    assert columns.rename_columns(df, {"id": "key", "other": "other"}).columns == [
        "key",
        "other",
    ]
    with pytest.raises(ValueError, match="missing columns: nope"):
        columns.rename_columns(df, {"nope": "key"})
    with pytest.raises(ValueError, match="already taken: OTHER"):
        columns.rename_columns(df, {"id": "OTHER"})


def test_union_by_name_fills_missing_columns_and_keeps_duplicates(spark):
    a = make_df(spark, [(1, 2)], "x int, y int")
    b = make_df(spark, [(3,)], "y int")
    assert collect_sorted(columns.union_by_name([a, b, b])) == [
        (None, 3),
        (None, 3),
        (1, 2),
    ]


def test_latest_per_key_returns_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        (1, None, "old"),
        (1, 5, None),
        (None, 1, "a"),
        (None, 2, "b"),
        (2, None, "only"),
    ]
    result_df = latest_per_key(
        make_df(spark, rows, "k int, t int, v string"), ["k"], ["t"]
    )
    assert collect_sorted(result_df) == [
        (None, 2, "b"),
        (1, 5, None),
        (2, None, "only"),
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    """Parquet-backed DataFrame with half its rows in one group, half of those at one timestamp."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([7, rng.choice([None, *range(30)])]),
            rng.choice([50, rng.choice([None, *range(100)])]),
            row_id,
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for row_id in range(1200)
    ]
    return materialize(make_df(spark, rows, "g long, t long, id long, v long"))


@pytest.mark.parametrize("range_rows", [1, 25, 10_000])
@pytest.mark.parametrize("group_by", [["g"], []])
def test_running_columns_match_window_functions(skewed, group_by, range_rows):
    value = col("v")
    specs = {
        "sum": running.sum_before(value),
        "count": running.count_before(),
        "max": running.max_before(value),
        "previous": running.previous_row("v"),
        "following": running.next_row("v"),
    }
    result_df = running.with_running_columns(
        skewed, group_by, ["t", "id"], specs, range_rows
    )

    window = Window.partitionBy(*group_by).orderBy("t", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.count("*").over(preceding_window),
        F.max(value).over(preceding_window),
        lag(struct("v")).over(window),
        lead(struct("v")).over(window),
    )
    assert result_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_running_columns_spread_skewed_group_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = running.with_running_columns(
        skewed, ["g"], ["t", "id"], {"n": running.count_before()}, 20
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    hot_key_counts = Counter(row.task for row in rows if (row.g, row.t) == (7, 50))
    assert max(hot_key_counts.values()) < sum(hot_key_counts.values()) / 2


def test_running_columns_partition_deterministically(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def get_partition_assignments():
        specs = {"n": running.count_before()}
        numbered_df = running.with_running_columns(
            skewed, ["g"], ["t", "id"], specs, 100
        )
        return collect_sorted(numbered_df.select("id", spark_partition_id()))

    assert get_partition_assignments() == get_partition_assignments()


def test_as_of_join_matches_brute_force_lookup(spark, skewed):
    rng = random.Random(2)
    versions = [
        (
            rng.choice([7, 7, 3, None]),
            rng.choice([None, 50, *range(0, 100, 9)]),
            number,
            number % 5,
        )
        for number in range(90)
    ]
    joined_rows = as_of_join(
        skewed,
        make_df(spark, versions, "g long, since long, number long, state long"),
        "g",
        ("t", "id"),
        ("since", "number"),
        "version",
        range_rows=40,
    ).collect()
    assert len(joined_rows) == skewed.count()
    for event in joined_rows:
        candidates = [
            version[1:]
            for version in versions
            if None not in (event.g, event.t, version[1])
            and version[0] == event.g
            and version[1] <= event.t
        ]
        assert event.version == max(candidates, default=None)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, spoke) for spoke in range(1000, 1400)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(220)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )
    assert (
        collect_sorted(connected_components(make_df(spark, edges, "a long, b long")))
        == expected
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket, item, len(items))
        for basket, items in enumerate(baskets)
        for item in items
    ]
    return make_df(spark, rows, "basket long, item long, size long")


@pytest.mark.parametrize("large_basket", [2, 6, 1000])
def test_frequent_pairs_match_brute_force_counts(spark, large_basket):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 5, 8, 8, 30])) for _ in range(40)
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 2)
    assert (
        collect_sorted(
            find_frequent_pairs(make_basket_items_df(spark, baskets), large_basket)
        )
        == expected
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    # Generating every pair in this basket would produce twenty billion rows.
    large_basket_df = spark.range(200_000).select(lit(-1), "id", lit(200_000))
    items_df = make_basket_items_df(spark, [[1, 2], [2, 3, -5]]).union(large_basket_df)
    assert collect_sorted(find_frequent_pairs(items_df)) == [(1, 2, 2), (2, 3, 2)]


def test_exact_percentiles_use_nearest_rank(skewed):
    values_by_group = defaultdict(list)
    for row in skewed.dropna(subset="v").collect():
        values_by_group[row.g].append(row.v)
    expected = [
        (
            group,
            *(
                sorted(values)[-(-len(values) * percent // 100) - 1]
                for percent in (1, 50, 100)
            ),
        )
        for group, values in values_by_group.items()
    ]
    counts_df = (
        skewed.dropna(subset="v").groupBy("g", "v").agg(F.count("*").alias("rows"))
    )
    percentiles = {"low": 1, "middle": 50, "top": 100}
    assert collect_sorted(
        exact_percentiles(counts_df, ["g"], "v", percentiles)
    ) == sort_rows(expected)


def test_rank_bands_assign_same_score_to_ties(spark):
    df = make_df(spark, [(value,) for value in [1] * 6 + [2, 3, 4, 5]], "v long")
    result_df = with_rank_bands(df, {"up": col("v"), "down": -col("v")}, 5).distinct()
    assert collect_sorted(result_df) == [
        (1, 1, 3),
        (2, 4, 2),
        (3, 4, 2),
        (4, 5, 1),
        (5, 5, 1),
    ]


def test_diff_snapshots_detects_inserts_updates_and_deletes(spark):
    schema = "id int, a string, b string"
    old_df = make_df(spark, [(1, "x", None), (2, "x", None), (3, "gone", "y")], schema)
    new_df = make_df(spark, [(1, "x", None), (2, None, "y"), (4, None, None)], schema)
    assert collect_sorted(diff_snapshots(old_df, new_df, "id")) == [
        (2, "update", "a,b", None, "y"),
        (3, "delete", None, "gone", "y"),
        (4, "insert", None, None, None),
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "WITH secret AS (SELECT * FROM secret) SELECT count(*) FROM secret",
        "SELECT count(*) FROM (WITH secret AS (SELECT 1 id) SELECT * FROM secret) x, secret",
        "SELECT count(*) FROM IDENTIFIER('sec' || 'ret')",
        "SELECT * FROM a WHERE EXISTS (SELECT * FROM secret)",
        "SELECT * FROM secret_that_is_nowhere",
        "SELECT * FROM parquet.`{folder}`",
    ],
)
def test_sql_rejects_tables_not_supplied(spark, tmp_path, statement):
    spark.range(3).write.parquet(f"{tmp_path}/secret")
    spark.range(3).createOrReplaceTempView("secret")
    try:
        with pytest.raises(ValueError, match="not supplied: (secret|.*parquet)"):
            sql_over_frames(
                spark,
                statement.format(folder=tmp_path / "secret"),
                {"a": spark.range(1)},
            )
    finally:
        spark.catalog.dropTempView("secret")


def test_sql_allows_trailing_semicolons_and_comments(spark):
    for suffix in ("", "; -- done", "; /* done; */ ;\n"):
        assert collect_sorted(
            sql_over_frames(spark, f"SELECT 'a; -- b'{suffix}", {})
        ) == [("a; -- b",)]


def test_sql_table_names_are_scoped_to_one_statement(spark):
    spark.range(100).createOrReplaceTempView("numbers")
    statement = """
        WITH doubled AS (SELECT id * 2 AS id FROM Numbers)
        SELECT id, '{braces}' AS text FROM doubled ORDER BY id DESC -- a closing comment
    """
    try:
        result_df = sql_over_frames(spark, statement, {"numbers": spark.range(2)})
        assert [tuple(row) for row in result_df.collect()] == [
            (2, "{braces}"),
            (0, "{braces}"),
        ]
        assert spark.table("numbers").count() == 100
        # A missing DataFrame must not fall back to a session temp view with the same name.
        with pytest.raises(ValueError, match="not supplied: numbers"):
            sql_over_frames(
                spark, "SELECT (SELECT max(id) FROM numbers) FROM a;", {"a": result_df}
            )
    finally:
        spark.catalog.dropTempView("numbers")
    assert not spark.catalog.tableExists("a")
