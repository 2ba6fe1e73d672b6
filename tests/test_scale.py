"""Test the distributed primitives against brute-force results and under data skew."""

import os
import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.lines import create_df
from tillmart.functions.numbers import tile
from tillmart.scale import staging
from tillmart.scale.asof import asof_join
from tillmart.scale.concurrency import map_concurrently
from tillmart.scale.graphs import connected_components, pagerank
from tillmart.scale.joins import KEY_ROWS, key_row_count, lookup_join
from tillmart.scale.ordering import with_cyclic_lead, with_row_number, with_running_sums
from tillmart.scale.pairs import Baskets


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_sums_match_native_window_functions(spark):
    rng = random.Random(0)
    teams = ["a", "a", "b", None]
    scores = [1, 1, 7, None]
    rows = [(row_id, rng.choice(teams), rng.choice(scores)) for row_id in range(503)]
    df = create_df(spark, rows, "id int, team string, score int")
    result_df = with_running_sums(
        df,
        order_by=[-F.col("score"), "id"],
        running={"position": F.lit(1), "so_far": F.col("id")},
        totals={"size": F.lit(1)},
        partition_by=["team"],
    )
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(F.desc_nulls_first("score"), "id")
    window_cols = [
        F.row_number().over(ordered_window),
        F.sum("id").over(ordered_window),
        F.count("*").over(team_window),
    ]
    expected = df.select("*", *window_cols, F.ntile(5).over(ordered_window)).collect()
    assert_rows_equal(
        result_df.withColumn("tile", tile("position", "size", 5)), expected
    )


def test_row_number_distributes_skewed_group_across_partitions(spark, as_on_a_cluster):
    df = spark.range(40_000).withColumns({"team": F.lit("hot"), "score": F.lit(1)})
    ranked_df = with_row_number(
        staging.materialize(df), ["score", "id"], partition_by=["team"]
    )
    correctly_ranked_df = ranked_df.filter(F.col("position") == F.col("id") + 1)
    assert correctly_ranked_df.count() == 40_000
    assert largest_partition_share(correctly_ranked_df) < 0.33


@pytest.mark.parametrize("hot_key", [0, None])
def test_non_broadcast_lookup_join_distributes_duplicate_rows(
    spark, as_on_a_cluster, hot_key
):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).alias("key")
    df = spark.range(20_000, numPartitions=8).select(key)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    assert joined_df.count() == 20_000
    assert largest_partition_share(joined_df) < 0.33


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    keys = [*[("a", 1)] * 40, *[("a", 2)] * 40, ("b", 1), (None, 1), ("c", None)]
    df = create_df(spark, keys, "name string, number int")
    lookup_rows = [("a", 1, "x"), ("b", 1, "y"), (None, 1, "z"), ("d", 1, "w")]
    lookup_df = create_df(spark, lookup_rows, "name string, number int, value string")
    expected_df = df.join(lookup_df, ["name", "number"], how)
    lookup_with_counts_df = lookup_df.withColumn(
        KEY_ROWS, F.when(F.col("name") == "a", 40).otherwise(1)
    )
    for right_df in (lookup_df, lookup_with_counts_df):
        salted_df = lookup_join(df, right_df, ["name", "number"], how)
        assert salted_df.columns == expected_df.columns
        assert_rows_equal(salted_df, expected_df.collect())


def test_lookup_join_with_key_counts_splits_partition_without_eager_scan(
    spark, as_on_a_cluster
):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(20_000, numPartitions=1).withColumn("key", key)
    lookup_df = df.groupBy("key").agg(key_row_count())
    assert (
        largest_partition_share(lookup_join(df, lookup_df, ["key"], spread_by=["id"]))
        < 0.33
    )
    lookup_join(df.filter(F.raise_error("read too early").isNull()), lookup_df, ["key"])


def test_cyclic_lead_returns_next_value_and_wraps_around(spark, as_on_a_cluster):
    result_df = with_cyclic_lead(
        spark.range(500, numPartitions=3), [-F.col("id")], "id", "next"
    )
    assert_rows_equal(
        result_df, [(row_id, (row_id - 1) % 500) for row_id in range(500)]
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(1)
    sizes = [40, 33, 25, 12, *rng.choices(range(1, 7), k=30)]
    return {
        f"b{index}": rng.sample(range(60), size) for index, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def tiled(spark, contents):
    basket_items = [
        (basket, item) for basket, items in contents.items() for item in items
    ]
    return Baskets(
        create_df(spark, basket_items, "basket string, item int"), block_size=5
    )


@pytest.fixture(scope="module")
def true_counts(contents):
    return Counter(
        pair for items in contents.values() for pair in combinations(sorted(items), 2)
    )


@pytest.mark.parametrize("min_count", [1, 2, 4])
def test_tiling_and_large_basket_pruning_preserve_frequent_pairs(
    tiled, true_counts, min_count
):
    assert tiled.largest(min_count - 1) == ["b0", "b1", "b2"][: min_count - 1]
    expected = [
        (*pair, count) for pair, count in true_counts.items() if count >= min_count
    ]
    assert expected
    assert_rows_equal(tiled.frequent_pairs(min_count), expected)


def test_top_companions_include_items_cooccurring_only_in_largest_basket(
    tiled, true_counts
):
    expected = []
    for item in range(60):
        candidates = [
            (-count, sum(pair) - item)
            for pair, count in true_counts.items()
            if item in pair
        ]
        for rank, (neg_count, other_item) in enumerate(sorted(candidates)[:3], start=1):
            expected.append((item, other_item, -neg_count, rank))
    assert_rows_equal(tiled.top_companions(3), expected)


def test_large_basket_pair_generation_is_distributed_across_partitions(spark):
    items_df = spark.range(2_000).select(
        F.lit("hot").alias("basket"), F.col("id").alias("item")
    )
    pairs_df = Baskets(staging.materialize(items_df)).pairs()
    assert pairs_df.count() == 2_000 * 1_999 // 2
    assert largest_partition_share(pairs_df) < 0.33


def test_frequent_pairs_does_not_expand_full_catalogue_basket(spark):
    large_basket_df = spark.range(1_000_000).select(F.lit("hot"), "id")
    small_basket_df = create_df(
        spark, [("b", 3), ("b", 5), ("b", -1)], "basket string, item bigint"
    )
    assert_rows_equal(
        Baskets(small_basket_df.union(large_basket_df)).frequent_pairs(2), [(3, 5, 2)]
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    rng = random.Random(2)
    records = [
        (rng.choice(["a", "b", None]), rng.choice([*range(30), None]))
        for _ in range(130)
    ]
    rows = records[:90]
    events = [(*record, tag) for tag, record in enumerate(records[90:])]
    sign = 1 if forward else -1

    def find_nearest_event(key, time):
        if None in (key, time):
            return None
        key_events = [
            (ts, tag)
            for event_key, ts, tag in events
            if event_key == key and ts is not None
        ]
        candidates = [(ts, tag) for ts, tag in key_events if sign * (ts - time) >= 0]
        return min(
            candidates, key=lambda event: (sign * event[0], -event[1]), default=None
        )

    joined_df = asof_join(
        create_df(spark, rows, "key string, time int"),
        create_df(spark, events, "key string, time int, tag int"),
        ["key"],
        "time",
        "event",
        forward,
    )
    assert_rows_equal(joined_df, [(*row, find_nearest_event(*row)) for row in rows])


def test_connected_components_of_shuffled_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(399, spoke) for spoke in range(300, 400)]]
    expected = [
        *[(n, 0) for n in range(200)],
        *[(n, 300) for n in range(300, 400)],
        (500, 500),
    ]
    nodes = create_df(spark, [row[:1] for row in expected], "node int")
    edges = create_df(spark, edges, "first int, second int")
    assert_rows_equal(connected_components(nodes, edges, "node", "root"), expected)


def test_pagerank_converges_on_bipartite_graph(spark):
    star_df = create_df(
        spark, [(0, spoke, 2) for spoke in (1, 2, 3)], "first int, second int, w int"
    )
    hub_rank = (0.15 / 4) * (1 + 3 * 0.85) / (1 - 0.85**2)
    assert_rows_equal(
        pagerank(star_df, "w"),
        [(0, 3, hub_rank), *[(n, 1, (1 - hub_rank) / 3) for n in (1, 2, 3)]],
    )


def test_staged_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    def create_staged_file(_=None) -> str:
        return (
            staging.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )

    outer_path = create_staged_file()
    with staging.scratch_scope():
        inner_paths = [
            create_staged_file(),
            *map_concurrently(spark, range(2), create_staged_file).values(),
        ]
        assert all(map(os.path.exists, inner_paths))
    assert outer_path.startswith(staging.shared_folder(spark).removeprefix("file:"))
    assert os.path.exists(outer_path) and not any(map(os.path.exists, inner_paths))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
