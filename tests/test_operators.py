"""Test the reusable transformations against plain Python references and on skewed inputs."""

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from firmatlas import Registry
from firmatlas.operators import quantiles, ranking
from firmatlas.operators.baskets import count_co_occurrences
from firmatlas.operators.graphs import connected_components, distances_from_roots
from firmatlas.operators.joins import (
    company_versions,
    estimate_hot_key_shares,
    join_both_skewed,
    join_skewed,
    prefilter_by_keys,
    join_company,
)
from firmatlas.operators.similarity import find_similar_texts
from firmatlas.sizing import fits_broadcast, ensure_parallelism
from firmatlas.workspace import materialize
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, list_scratch_tables, temporary_settings


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 25 != 1, F.col("id") % 1001
    )
    return spark.range(8000, numPartitions=4).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    right_df = table(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key bigint, name string"
    )
    salted_df = join_skewed(skewed, right_df, "key", how, salt_by="id")
    assert_same_rows(salted_df, skewed.join(right_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    right_df = spark.range(1001).groupBy(F.col("id").alias("key")).count()
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_skewed(skewed, right_df, "key", salt_by="id")
        partition_sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_salted_join_spreads_hot_keys_from_both_sides(spark, skewed, as_if_large):
    skewed_key = F.greatest("id", F.lit(3990)) - 3989
    right_df = spark.range(4000).select(skewed_key, "id").toDF("key", "other")
    right_df = right_df.union(spark.range(1).select("id", "id"))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_both_skewed(skewed, right_df, "key", salt_by=("id", "other"))
        rows = joined_df.select("*", F.spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in rows], skewed.join(right_df, "key"))
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


def test_hot_key_estimates_are_cached_per_table_and_key(spark, tiny_dir, as_if_large):
    first, second = (Registry(spark, tiny_dir).establishments for _ in range(2))
    assert estimate_hot_key_shares(first, ["uf"]) is estimate_hot_key_shares(
        second, ["uf"]
    )
    assert estimate_hot_key_shares(first, ["uf"]) != estimate_hot_key_shares(
        first, ["cnpj_basico"]
    )


def test_join_company_spreads_duplicate_rows_from_single_file(spark, as_if_large):
    df = materialize(
        spark.range(8000, numPartitions=1).select(F.lit("7").alias("cnpj_basico"))
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined_df = join_company(df, df.distinct())
        sizes = Counter(joined_df.select(F.spark_partition_id()).collect())
    assert sizes.total() == 8000 and max(sizes.values()) < sizes.total() / 5


@pytest.mark.parametrize(("repeats", "rows_of_it"), [(2, 2), (500, 1)])
def test_only_heavily_duplicated_companies_are_aggregated(
    spark, as_if_large, repeats, rows_of_it
):
    df = table(
        spark, [("1", "a")] * repeats + [("2", None)], "cnpj_basico string, name string"
    )
    expected = [("1", "a", repeats // rows_of_it)] * rows_of_it + [("2", None, 1)]
    assert_same_rows(company_versions(df, "name"), expected)


def test_repartitions_only_when_scan_parallelism_is_low(spark, as_if_large):
    cores = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        materialize(
            spark.range(50_000 * cores, numPartitions=n_files).select(
                F.rand(0).alias("x")
            )
        )
        for n_files in (1, cores)
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "512k"}):
        assert ensure_parallelism(multi_file_df) is multi_file_df
        partition_ids = (
            ensure_parallelism(single_file_df).select(F.spark_partition_id()).distinct()
        )
        assert partition_ids.count() * 2 >= cores


def test_fits_broadcast_rejects_large_table_of_duplicates(spark):
    df = spark.range(1_000_000, numPartitions=1).select(
        F.lit("one long name").alias("name")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert not fits_broadcast(materialize(df))


@pytest.mark.parametrize(
    ("threshold", "kept"), [("-1", 8000), ("5k", 2), ("10m", 8000)]
)
def test_prefilter_requires_large_table_and_broadcastable_keys(
    spark, skewed, threshold, kept
):
    keys_df = table(spark, [(3,), (3,), (4,), (None,)], "id bigint")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert prefilter_by_keys(materialize(skewed), keys_df, "id").count() == kept


def test_staged_top_n_respects_per_group_limits(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(ranking, "FAN_IN", 2)
    df = skewed.select(
        (F.col("key") % 3).alias("key"), (F.col("id") % 700).alias("score")
    )
    top_df = ranking.top_n_in_stages(
        df.dropna(), ["key"], [F.asc("score")], 40 - F.col("key") * 20
    )
    scores = defaultdict(list)
    for key, score in df.dropna().collect():
        scores[key].append(score)
    expected = [
        (key, score, position)
        for key in scores
        for position, score in enumerate(sorted(scores[key])[: 40 - key * 20], start=1)
    ]
    assert_same_rows(top_df, expected)


def test_top_n_per_group_supports_large_limits(skewed):
    group_df = skewed.filter("key = 0")
    expected = enumerate(sorted(group_df.collect(), reverse=True)[:1500], start=1)
    top_df = ranking.top_n_per_group(group_df, ["key"], [F.desc("id")], 1500)
    assert_same_rows(top_df, [(*row, position) for position, row in expected])


def test_top_n_rows_staged_merge_matches_single_stage(skewed, as_if_large, monkeypatch):
    single_stage_rows = ranking.top_n_rows(skewed, [F.desc("id")], 1200).collect()
    monkeypatch.setattr(ranking, "MOST_MERGED_ROWS", 0)
    assert_same_rows(
        ranking.top_n_rows(skewed, [F.desc("id")], 1200), single_stage_rows
    )


def test_key_cutoff_approximates_target_rank(skewed, as_if_large):
    assert 250 <= ranking.estimate_key_cutoff(skewed, F.col("id"), 500) <= 750
    assert ranking.estimate_key_cutoff(skewed.dropna(), F.col("key"), 500) == 0
    assert ranking.estimate_key_cutoff(skewed, F.col("id"), 5000) is None


@pytest.mark.parametrize("accuracy", [10, quantiles.SKETCH_ACCURACY])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    rng = random.Random(1)
    groups = {
        str(size): [rng.expovariate(1) for _ in range(size)] for size in (1, 2, 5, 3000)
    }
    groups |= {None: [1.0] * 50 + [9.0] * 50, "unknown": []}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    medians = quantiles.aggregate_with_median(
        table(spark, rows, "g string, v double"), ["g"], "v"
    )
    expected = {
        g: statistics.median(values) if values else None for g, values in groups.items()
    }
    assert dict(medians.collect()) == expected


def test_co_occurrence_counts_use_basket_weights(spark):
    rows = [(["a", "b", "c"], 2), (["a", "c"], 5), (["b"], 1), ([], 9)]
    pairs = count_co_occurrences(
        table(spark, rows, "items array<string>, weight bigint")
    )
    assert_same_rows(
        pairs, [("a", "b", 2, 7, 3), ("a", "c", 7, 7, 7), ("b", "c", 2, 3, 7)]
    )


def make_graph_edges() -> list[tuple[int, int]]:
    """Build a long chain with a shortcut, a star, rooted and isolated cycles, and random edges."""
    rng = random.Random(2)
    chain = [*itertools.pairwise(range(70)), (3, 11)]
    star = [(100, leaf) for leaf in range(101, 250)]
    cycles = [(300, 301), (301, 302), (302, 301), (310, 311), (311, 310)]
    random_edges = [tuple(rng.sample(range(400, 500), 2)) for _ in range(90)]
    return chain + star + cycles + random_edges + star[:9]


def bfs_depths(start: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    depths, frontier = {start: 0}, {start}
    for depth in itertools.count(1):
        frontier = {b for a, b in edges if a in frontier and b not in depths}
        if not frontier:
            return depths
        depths |= dict.fromkeys(frontier, depth)


def test_connected_components_match_bfs(spark):
    edges = make_graph_edges()
    undirected_edges = edges + [(b, a) for a, b in edges]
    depths = {
        node: bfs_depths(node, undirected_edges)
        for node in {a for a, _ in undirected_edges}
    }
    edges_df = table(spark, edges, "a int, b int")
    tables_before = list_scratch_tables(spark)
    result_df = connected_components(edges_df)
    assert len(list_scratch_tables(spark) - tables_before) == 1
    assert_same_rows(
        result_df, [(node, min(nodes), len(nodes)) for node, nodes in depths.items()]
    )


@pytest.mark.parametrize("has_hub", [False, True])
def test_distances_from_roots_match_bfs(spark, has_hub):
    hub = [(owner, 100) for owner in range(600, 640)] + [
        (101, 700),
        (700, 701),
        (701, 100),
    ]
    edges = (
        hub + [edge for edge in make_graph_edges() if edge[0] == 100]
        if has_hub
        else make_graph_edges()
    )
    roots = {a for a, _ in edges} - {b for _, b in edges}
    expected = [
        (root, node, depth)
        for root in roots
        for node, depth in bfs_depths(root, edges).items()
        if depth
    ]
    edges_df = table(spark, edges, "a int, b int")
    tables_before = list_scratch_tables(spark)
    assert_same_rows(distances_from_roots(edges_df), expected)
    assert len(list_scratch_tables(spark) - tables_before) == 1


def add_typos(name: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        position = rng.randrange(len(name) + 1)
        inserted = rng.choice(["", "a", "ç", " "])
        n_deleted = rng.randrange(2)
        name = name[:position] + inserted + name[position + n_deleted :]
    return name


@pytest.mark.parametrize(
    ("most_edits", "bucket_size"), [(1, 12), (2, 24), (3, 64), (2, 512)]
)
def test_find_similar_texts_matches_brute_force(spark, most_edits, bucket_size):
    rng = random.Random(most_edits)
    stems = ["".join(rng.choices("abcdeçé", k=rng.randrange(16))) for _ in range(30)]
    names = [stem + suffix for stem in stems for suffix in ("", " comércio ltda")]
    texts = {add_typos(name, edits, rng) for name in names for edits in range(4)}
    rows = [("large", name) for name in texts] + [
        ("small", name) for name in sorted(texts)[:9]
    ]
    expected = [
        (group, a, b, distance)
        for (group, a), (other_group, b) in itertools.combinations(sorted(rows), 2)
        if group == other_group and abs(len(a) - len(b)) <= most_edits
        if (distance := edit_distance(a, b)) <= most_edits
    ]
    pairs = find_similar_texts(
        table(spark, rows, "group string, text string"), most_edits, bucket_size
    )
    assert len(expected) > 50
    assert_same_rows(pairs, expected)
