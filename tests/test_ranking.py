"""Global ranks and neighbour pairs against brute force, including one very hot key."""

from __future__ import annotations

from pyspark.sql import functions as F

from paneltide.operators.ranking import equal_groups, previous_in_group, with_global_rank


def test_global_rank_matches_sorted_order(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, id int")
    ranked = {r["id"]: r["_rank"] for r in with_global_rank(df, ["a", "b", "id"]).collect()}
    expected = {row[2]: pos for pos, row in enumerate(sorted(rows))}
    assert ranked == expected


def test_equal_groups_match_ntile_sizes(spark):
    for n in (1, 2, 3, 4, 5, 7, 10, 13):
        base, extra = divmod(n, 4)
        sizes = [base + (1 if g < extra else 0) for g in range(4)]
        expected = [g + 1 for g, s in enumerate(sizes) for _ in range(s)]
        df = spark.range(n).withColumn("g", equal_groups(F.col("id"), n, 4))
        assert [r["g"] for r in df.orderBy("id").collect()] == expected


def test_previous_in_group_with_a_hot_key(spark):
    # Key "hot" holds most rows, as a skewed entity would.
    rows = [("hot" if i % 10 else f"k{i % 30}", i, i % 3) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    pairs = previous_in_group(df, ["g"], ["t"], ["t", "v"]).select("g", "t", "prev_t", "v", "prev_v").collect()
    got = sorted(tuple(r) for r in pairs)
    expected = []
    by_group = {}
    for g, t, v in sorted(rows):
        by_group.setdefault(g, []).append((t, v))
    for g, items in by_group.items():
        for (t0, v0), (t1, v1) in zip(items, items[1:]):
            expected.append((g, t1, t0, v1, v0))
    assert got == sorted(expected)


def test_a_frequent_value_is_split_across_partitions(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(7).alias("v"))
    ranked = with_global_rank(df, ["v"], num_partitions=8)
    assert [r["_rank"] for r in ranked.orderBy("_rank").collect()] == list(range(20000))
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert max(sizes) < 20000 / 8 * 2
