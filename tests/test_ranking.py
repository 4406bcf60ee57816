"""Exact ranks within groups, including one group far larger than the rest."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlake.operators.ranking import rank_within_groups


def test_ranks_equal_row_number_with_a_hot_group(spark):
    hot = [("hot", i % 97, i) for i in range(3000)]
    cold = [(f"g{j}", j % 5, j) for j in range(40)]
    df = spark.createDataFrame(hot + cold + [(None, 1, 99999)], "g string, v int, id int")
    order = [F.desc("v"), F.asc("id")]
    got = rank_within_groups(df, ["g"], order, partitions=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    def key(r):
        return (r.g or "", r.id)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_hot_group_spans_several_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(5000)], "g string, v int")
    spread = (
        df.repartitionByRange(8, "g", "v").select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert spread > 1
    ranks = [r["rank"] for r in rank_within_groups(df, ["g"], [F.asc("v")], partitions=8).orderBy("v").collect()]
    assert ranks == list(range(1, 5001))


def test_small_groups_use_the_window_path_with_the_same_ranks(spark):
    df = spark.createDataFrame([(f"g{i % 7}", i % 13, i) for i in range(500)], "g string, v int, id int")
    order = [F.desc("v"), F.asc("id")]
    via_window = {(r.g, r.id): r["rank"] for r in rank_within_groups(df, ["g"], order).collect()}
    via_ranges = {(r.g, r.id): r["rank"] for r in rank_within_groups(df, ["g"], order, partitions=4).collect()}
    assert via_window == via_ranges
