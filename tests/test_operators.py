from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from schoolmart.operators import profiling, reconcile
from schoolmart.operators.dedupe import flag_duplicates, deduplicate_by_key
from schoolmart.operators.graph import connected_components, resolve_chains
from schoolmart.operators.id_counts import count_ids
from schoolmart.operators.joins import salted_join
from schoolmart.operators.kmeans import kmeans
from schoolmart.operators.nearest import find_neighbours
from schoolmart.operators.numbering import (
    number_by_position,
    number_sorted,
    number_unordered,
)
from schoolmart.operators.validation import ValidationResult
from schoolmart.session import session_settings
from tests.support import get_physical_plan, collect_sorted_rows, table


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, 3000, numPartitions=12).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        salted_join(skewed, lookup_df, "key", how, rows_per_salt=50)
    ) == collect_sorted_rows(expected_df)


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    joined_df = salted_join(
        skewed, spark.range(3000).toDF("key"), "key", "left", rows_per_salt=50
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 500


def test_deduplicate_by_key_keeps_whole_first_row_and_prunes_before_shuffle(spark):
    df = table(
        spark,
        "key string, line int, value string",
        [("a", 2, "x"), ("a", 1, None), (None, 0, "y")],
    )
    deduplicated_df = deduplicate_by_key(df.repartition(3), "key", "line")
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df) == [("a", 1, None)]


def test_number_by_position_assigns_consecutive_ids_to_sparse_positions(
    spark, as_if_large
):
    rng = random.Random(1)
    sparse_positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (10, 16, 40, 63)
        for _ in range(200)
    }
    positions = sorted(sparse_positions | {-(2**63), 2**62, *range(16_000, 17_000)})
    df = table(spark, "line bigint", [(p,) for p in [*positions, None]]).repartition(5)
    numbered_df = number_by_position(df, "line", "id", after=10)
    assert collect_sorted_rows(numbered_df, "id", "line") == list(
        enumerate([*positions, None], 11)
    )


def test_number_by_position_bounds_partition_size_for_compressible_input(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        numbered_df = number_by_position(spark.range(3_000_000), "id", "number")
        partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("number") == F.col("id") + 1).alias("right")
        )
        partition_sizes = [
            size for (size,) in collect_sorted_rows(partition_counts_df, "right")
        ]
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 1_500_000


def test_count_ids_is_exact_across_bigint_range(spark):
    ids = [*range(-70, 130), 5, 5, 63, None, -(2**63), 2**63 - 1]
    df = table(spark, "id bigint", [(n,) for n in ids]).repartition(3)
    counts_df = count_ids(df, "id", filled=F.count("id"))
    assert collect_sorted_rows(counts_df) == [(206, 202, -(2**63), 2**63 - 1, 205)]
    assert collect_sorted_rows(count_ids(df.limit(0), "id")) == [(0, 0, None, None)]


def test_number_sorted_computes_ranks_and_running_totals_per_group(spark, as_if_large):
    rng = random.Random(2)
    data = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(5), n)
        for n in range(600)
    ]
    expected = []
    for group in ("a", "b", None):
        group_rows = sorted(
            (row for row in data if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_totals = list(itertools.accumulate(row[1] for row in group_rows))
        expected += [
            (*row, rank, running_totals[rank - 1], running_totals[-1])
            for rank, row in enumerate(group_rows, 1)
        ]
    df = table(spark, "g string, v int, n int", data).repartition(4)
    ranked_df = number_sorted(
        df, [F.desc("v"), "n"], "rank", by=["g"], accumulate=["v"]
    )
    assert set(collect_sorted_rows(ranked_df)) == set(expected)


def test_number_unordered_assigns_distinct_numbers_to_duplicate_rows(spark):
    df = spark.range(0, 90, numPartitions=7).select((F.col("id") % 3 == 0).alias("g"))
    expected = [(False, n) for n in range(1, 61)] + [(True, n) for n in range(1, 31)]
    assert collect_sorted_rows(number_unordered(df, "n", by=["g"])) == expected


@pytest.mark.parametrize("large", [False, True])
def test_validation_reports_first_reject_reason_and_splits_rows(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    cases = [
        (1, "ok", "èè", None),
        (2, None, "x", None),
        (3, "gone", None, "missing_value"),
        (4, "gone", "ab ", "too_long"),
        (5, "OK", "x", "unknown"),
    ]
    df = table(spark, "n int, key string, text string", [case[:3] for case in cases])
    reference_df = table(spark, "code string", [("ok",)])
    validation = ValidationResult.of(df).require(["text"]).limit_lengths({"text": 2})
    validation = validation.foreign_key("key", reference_df, "unknown").for_reuse()
    assert collect_sorted_rows(validation.labelled()) == cases
    assert collect_sorted_rows(validation.accepted()) == [
        case[:3] for case in cases[:2]
    ]
    assert collect_sorted_rows(validation.rejected()) == cases[2:]


def test_flag_duplicates_flags_all_but_first_row_per_key(spark):
    cases = [
        (None, "a", True),
        (None, "b", False),
        (1, "a", False),
        (2, "a", True),
        (3, None, True),
    ]
    df = table(spark, "line int, key string", [case[:2] for case in cases])
    assert collect_sorted_rows(flag_duplicates(df, "key", "line", "repeated")) == cases


@pytest.mark.parametrize(("lost", "severity"), [(1, "low"), (5, "medium"), (6, "high")])
def test_orphan_impact_severity_uses_strict_thresholds(spark, lost, severity):
    fact_df = table(
        spark,
        "key string, n int",
        [("a", 100 - lost), (None, 1), ("b", lost - 1), ("b", None)],
    )
    dimension_df = table(spark, "key string", [("a",), ("a",), (None,)])
    impact_df = reconcile.orphan_impact(fact_df, dimension_df, "key", "n")
    assert collect_sorted_rows(impact_df) == [
        (100, 100 - lost, lost, 100 - lost, lost, severity)
    ]


def test_numeric_profile_interpolates_quartiles_and_reports_all_null_columns(spark):
    values = [(x, None, 7 if x == 1 else None, "text") for x in (1, 2, 3, 4, None)]
    df = table(spark, "a int, b int, c int, d string", values)
    assert collect_sorted_rows(profiling.profile_numeric({"t": df})) == [
        ("t", "a", 4, 2.5, pytest.approx(1.2909944487), 1, 1.75, 2.5, 3.25, 4),
        ("t", "b", 0, None, None, None, None, None, None, None),
        ("t", "c", 1, 7.0, None, 7, 7.0, 7.0, 7.0, 7),
    ]


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = random.Random(3)
    edges = {n: n + 1 for n in range(70)}
    edges |= {n: rng.randrange(100, 215) for n in range(100, 200)}
    edges |= {300: 301, 301: 302, 302: 300, 303: 300, 310: 311, 311: 310}
    edges |= dict.fromkeys(range(400, 500), 5)

    def traverse(node):
        for hops in range(1, len(edges) + 1):
            node = edges[node]
            if node not in edges:
                return node, hops
        return None, None

    chains_df = resolve_chains(table(spark, "node int, next int", edges.items()))
    assert collect_sorted_rows(chains_df) == [
        (node, edges[node], *traverse(node)) for node in sorted(edges)
    ]


def test_connected_components_matches_reference_implementation(spark):
    rng = random.Random(4)
    path = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path),
        *[(999, n) for n in range(900, 960)],
        (7, 7),
        (None, 3),
        (1, None),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    component_by_node = defaultdict(set)
    for a, b in edges:
        if None not in (a, b):
            merged = component_by_node[a] | component_by_node[b] | {a, b}
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "a int, b int", edges), "a", "b")
        )
        == expected
    )


def test_find_neighbours_includes_nearest_candidate(spark, as_if_large):
    rng = random.Random(5)
    query_points = [
        (f"s{n}", rng.choice("aaabcd"), rng.randrange(300)) for n in range(200)
    ]
    candidates = [(f"c{n}", rng.choice("aabc"), rng.randrange(300)) for n in range(80)]
    schema = "name string, block string, x int"
    pairs_df = find_neighbours(
        table(spark, schema, query_points),
        table(spark, schema, candidates),
        "block",
        "x",
        "name",
    )
    actual_df = pairs_df.groupBy("name").agg(
        F.min(F.abs(F.col("x") - F.col("candidate.x"))), F.count("*") <= 2
    )
    expected = [
        (name, min(abs(x - c[2]) for c in candidates if c[1] == block), True)
        for name, block, x in query_points
        if block != "d"
    ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_kmeans_converges_to_same_local_optimum_regardless_of_partitioning(spark):
    rng = random.Random(6)
    centres = [(0, 0), (8, 0), (0, 9), (6, 7)]
    points_df = table(
        spark,
        "x double, y double",
        [(rng.gauss(x, 2), rng.gauss(y, 2)) for x, y in centres * 20],
    )
    result = collect_sorted_rows(kmeans(points_df, ["x", "y"], 4, "cluster"))
    centroids = []
    for cluster in range(4):
        members = [row[:2] for row in result if row[2] == cluster]
        centroids.append([sum(axis) / len(members) for axis in zip(*members)])
    for x, y, cluster in result:
        min_distance = min(math.dist((x, y), centroid) for centroid in centroids)
        assert math.dist((x, y), centroids[cluster]) <= min_distance + 1e-5
    assert (
        collect_sorted_rows(kmeans(points_df.repartition(5), ["x", "y"], 4, "cluster"))
        == result
    )


def test_kmeans_caps_cluster_count_at_distinct_point_count(spark):
    points_df = table(spark, "x double", [(1 / 3,), (1 / 3,), (5 / 7,)])
    assert collect_sorted_rows(kmeans(points_df, ["x"], 4, "cluster"), "cluster") == [
        (0,),
        (0,),
        (1,),
    ]
