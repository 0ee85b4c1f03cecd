"""Compare the distributed algorithms with brute-force implementations on adversarial data."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from sitecat.algorithms import edit_distance, graphs, linkage, nearest, ordering
from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.geo import SPAIN_BOUNDS
from tests import brute_force
from tests.support import assert_rows, get_final_plan, get_query_plan, records


def collect_groups(components_df, member_col: str) -> set[frozenset]:
    groups = defaultdict(set)
    for row in records(components_df):
        groups[row["component"]].add(row[member_col])
    return set(map(frozenset, groups.values()))


@pytest.fixture
def hot_rows(spark, settings):
    """Return a DataFrame skewed to one key, with broadcast joins disabled and AQE skew thresholds lowered."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    return spark.range(50_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") < 999, F.col("id")).otherwise(1)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, hot_rows, how):
    joined_df = skew_safe_join(
        hot_rows, spark.range(500).groupBy(F.col("id").alias("key")).count(), "key", how
    )
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum())


def test_skew_join_applies_to_consecutive_joins_on_same_key(spark, hot_rows):
    joined_df = skew_safe_join(
        skew_safe_join(hot_rows, spark.range(5).toDF("key"), "key"),
        spark.range(9).toDF("key"),
        "key",
    )
    assert get_final_plan(joined_df).count("skew=true") == 2


def test_exploded_rows_are_not_broadcast(spark):
    exploded_df = spark.range(1).select(
        F.explode(F.array(F.lit(None), F.lit(-1), "id")).alias("key")
    )
    joined_df = skew_safe_join(
        exploded_df, spark.range(2_000_000).toDF("key"), "key", "inner"
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_rows(joined_df, [(0,)])


@pytest.mark.parametrize("rows_per_slice", [1_000_000, 9], ids=["whole", "sliced"])
def test_ordered_rows_running_sum_lag_and_lead(spark, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f'"{n % 40}']), n, rng.choice([None, 1, 5]))
        for n in range(400)
    ]
    ordered = ordering.OrderedRows(
        spark.createDataFrame(rows[::-1], "key string, n int, value int"),
        ["key"],
        ["n"],
    )
    value = F.col("value")
    result_df = (
        ordered.running_sum("sum", F.col("n"))
        .previous("before", value)
        .following("after", value)
        .to_frame()
    )
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        sums = list(accumulate(row[1] for row in group))
        expected += [
            (*row, sums[i], values[i], values[i + 2]) for i, row in enumerate(group)
        ]
    assert_rows(result_df, expected)


def test_row_numbering_spreads_identical_rows_across_partitions(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 200)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(20_000).select(
        F.lit(1).alias("key"), F.lit(1).alias("id")
    )
    partition_id = F.spark_partition_id().alias("task")
    numbered_rows = records(
        ordering.add_row_numbers(duplicates_df, ["key"], ["id"], "n").select(
            "n", partition_id
        )
    )
    assert sorted(row["n"] for row in numbered_rows) == list(range(1, 20_001))
    partition_ids = [row["task"] for row in numbered_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_000, 1_400)]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ] * 2
    edges += [(-(2**63), 2**63 - 1)]
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    components_df = graphs.connected_components(
        spark.createDataFrame([*edges, (5, None)], "a long, b long")
    )
    assert collect_groups(components_df, "node") == brute_force.connected_components(
        [node for edge in non_loop_edges for node in edge], non_loop_edges
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycle = [(100 + n, 100 + (n + 1) % 200) for n in range(200)] + [
        (400, 100),
        (401, 400),
    ]
    resolved_df = graphs.resolve_chains(
        spark.createDataFrame(chain + cycle, "node int, next int")
    )
    assert_rows(
        resolved_df,
        [(n, 70, 70 - n) for n, _ in chain] + [(n, None, None) for n, _ in cycle],
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_edit_distance_join_on_short_texts_and_shared_prefixes(
    spark, monkeypatch, max_edits
):
    monkeypatch.setattr(edit_distance, "CROWD", 4)
    rng = random.Random(max_edits)

    def generate_texts() -> set[str]:
        fragments = [
            "".join(rng.choices("abc", k=rng.randrange(1, 8))) for _ in range(150)
        ]
        return {
            rng.choice(["{}", "residenciamunicipal{}", "centro{}desalud"]).format(
                fragment
            )
            for fragment in fragments
        }

    query_texts = generate_texts()
    reference_texts = generate_texts()
    dfs = [
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (query_texts, reference_texts)
    ]
    expected = [
        (a, b, distance)
        for a in query_texts
        for b in reference_texts
        if (distance := brute_force.edits(a, b)) <= max_edits
    ]
    assert_rows(edit_distance.edit_distance_join(*dfs, max_edits), expected)


def make_clustered_points(
    seed: int, spreads: tuple[float, ...], apart: float
) -> list[tuple[int, float, float]]:
    """Generate one cluster of points per spread (in degrees), spaced ``apart`` degrees along a meridian."""
    rng = random.Random(seed)
    coordinates = [
        (
            43.9 - cluster_index * apart + rng.uniform(0, spread),
            rng.uniform(-spread, spread),
        )
        for cluster_index, spread in enumerate(spreads)
        for _ in range(90)
    ]
    return [
        (point_id, *lat_lon)
        for point_id, lat_lon in enumerate(rng.sample(coordinates, len(coordinates)))
    ]


def test_nearest_points_in_clusters_of_varying_density(spark):
    points = make_clustered_points(3, (0.0, 1e-5, 1e-3, 0.3), apart=0.02)
    origins = {
        point[1:]
        for point in points[::3] + make_clustered_points(4, (1e-5, 0.5), apart=0.03)
    }
    nearest_df = nearest.find_nearest_points(
        spark.createDataFrame(list(origins), "lat double, lon double"),
        spark.createDataFrame(points, "id long, lat double, lon double"),
        count=4,
        within_m=5_000,
    )
    expected = []
    for origin in origins:
        ranked = sorted(
            (brute_force.great_circle_metres(origin, point[1:]), point[0])
            for point in points
        )
        expected += [
            (*origin, rank, *neighbour)
            for rank, neighbour in enumerate(ranked[:4])
            if neighbour[0] <= 5_000
        ]
    assert_rows(
        nearest_df.select("lat", "lon", F.posexplode("nearest")).select(
            "lat", "lon", "pos", "col.*"
        ),
        expected,
    )


def test_cluster_by_distance_with_gaps_near_threshold(spark):
    points = make_clustered_points(
        5, (1e-5, 0.0, 1e-5, 0.0, 1.05e-5, 1e-7, 0.004), apart=0.000464
    )
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if brute_force.great_circle_metres(a[1:], b[1:]) <= 50
    ]
    components_df = linkage.cluster_by_distance(
        spark.createDataFrame(points, "id long, lat double, lon double"),
        50,
        SPAIN_BOUNDS,
    )
    assert collect_groups(components_df, "id") == brute_force.connected_components(
        [point[0] for point in points], edges
    )
