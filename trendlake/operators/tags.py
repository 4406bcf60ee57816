"""Tag reports: top tags, heavy hitters, co-occurring pairs and topic components.

All of them start from distinct (region, video_id, tag) uses, built by
exploding each row's normalised tags and de-duplicating with a map-side
combined aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlake.functions.tags import video_tags
from trendlake.lake import new_run_folder, work_root

TOP_SALT = 64


def top_tags_per_region(df: DataFrame, k: int = 20, salt: int = TOP_SALT) -> DataFrame:
    """The ``k`` tags used by most videos in each region (ties by tag).

    Counting is a keyed aggregate on (region, tag).  The ranking is two-stage:
    the top ``k`` of every (region, hash bucket of tag) first, so the final
    window holds at most ``k * salt`` rows per region.
    """
    counts = video_tags(df).groupBy("region", "tag").agg(F.count(F.lit(1)).alias("videos"))
    order = [F.desc("videos"), F.asc("tag")]
    w1 = Window.partitionBy("region", "bucket").orderBy(*order)
    pre = (
        counts.withColumn("bucket", F.pmod(F.xxhash64("tag"), F.lit(salt)))
        .withColumn("r1", F.row_number().over(w1))
        .where(F.col("r1") <= k)
    )
    w2 = Window.partitionBy("region").orderBy(*order)
    return (
        pre.withColumn("rank", F.row_number().over(w2).cast("int"))
        .where(F.col("rank") <= k)
        .select("region", "rank", "tag", "videos")
    )


def tag_use_sketches(uses: DataFrame, support: float) -> DataFrame:
    """region, uses and a summary of the tags that carry at least ``support`` of them.

    The summary holds a bounded number of tags with counts, however many tags
    there are.  Counts are too high by at most 3.5 / 16,384 of the uses at a
    support of 0.001.  Summaries of several tables can be merged with
    ``approx_top_k_combine``.
    """
    held = F.expr(f"approx_top_k_accumulate(tag, {math.ceil(10 / support)})")
    return uses.groupBy("region").agg(F.count(F.lit(1)).alias("uses"), held.alias("sketch"))


def frequent_tags(df: DataFrame, support: float = 0.001) -> DataFrame:
    """Tags carrying at least ``support`` of their region's tag uses, with estimated counts.

    A use is a distinct (video_id, tag) in a region.  No such tag is missing, none
    returned has less than half the support, and counts are off by less than
    half of it.
    """
    found = tag_use_sketches(video_tags(df), support)
    # Fewer than 2 / support tags can reach half the support.
    top = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / support)})")
    rows = found.select("region", "uses", F.explode(top).alias("top"))
    return rows.where(F.col("top.count") >= F.lit(support) * F.col("uses")).select(
        "region", F.col("top.item").alias("tag"), F.col("top.count").cast("double").alias("approx_uses")
    )


def _video_tag_sets(df: DataFrame) -> DataFrame:
    """Distinct (video_id, tag) over all regions."""
    return video_tags(df, region=False)


# Videos with more frequent tags than this are handled without enumerating
# all of their pairs (an id shared by many videos can carry a huge tag set).
LARGE_TAG_SET = 256


def _pairs_in(arrays: DataFrame) -> DataFrame:
    """(tag_a, tag_b) for every pair tag_a < tag_b within each sorted ``tags`` array."""
    tags = F.col("tags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.size(tags)), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))
            ),
        )
    )
    return arrays.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")


PAIR_BLOCKS = 16
SLICE_VIDEOS = 10_000


def _block_pairs(rows: DataFrame, blocks: int = PAIR_BLOCKS) -> DataFrame:
    """(video_id, tag_a, tag_b) for pairs of tags within each video, without one group per video.

    Each (video, tag) row is hashed into one of ``blocks`` blocks and meets
    the rows of every other block of the same video under the key
    (video, lower block, higher block); each join group holds about
    ``1 / blocks`` of a video's tags per side, so a video with a huge tag set
    is paired by many tasks.
    """
    r = rows.withColumn("blk", F.pmod(F.xxhash64("tag"), F.lit(blocks)).cast("int"))
    left = r.select(
        "video_id", F.col("tag").alias("x"), F.col("blk").alias("i"), F.explode(F.sequence("blk", F.lit(blocks - 1))).alias("j")
    )
    right = r.select(
        "video_id", F.col("tag").alias("y"), F.col("blk").alias("j"), F.explode(F.sequence(F.lit(0), "blk")).alias("i")
    )
    met = left.join(right, ["video_id", "i", "j"])
    once = ((F.col("i") < F.col("j")) & (F.col("x") != F.col("y"))) | ((F.col("i") == F.col("j")) & (F.col("x") < F.col("y")))
    return met.where(once).select("video_id", F.least("x", "y").alias("tag_a"), F.greatest("x", "y").alias("tag_b"))


def tag_pairs(
    df: DataFrame, min_videos: int, large_tag_set: int = LARGE_TAG_SET, slice_videos: int = SLICE_VIDEOS
) -> DataFrame:
    """Pairs of distinct tags carried together by at least ``min_videos`` videos.

    1. Tags used by fewer than ``min_videos`` videos cannot be in a result
       pair and are dropped (a keyed count joined back by tag).
    2. Videos with at most ``large_tag_set`` remaining tags gather them into
       one sorted array and generate its pairs (bounded per video); pair
       counts are a map-side combined aggregate.
    3. Videos with larger tag sets are never gathered into one row.  Their
       share of a pair already seen in an ordinary video is counted by joining
       the pair to the large videos holding its first tag and checking the
       second tag.  A pair seen only in large videos needs both tags in at
       least ``min_videos`` large videos; only such tags are paired there, by
       a block-split join that spreads each video over many tasks.

    The counts are exact whatever the split.
    """
    spark = df.sparkSession
    run = new_run_folder(spark, "tag_pairs")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written once, so that later steps don't compute them again and Spark knows their size when it plans joins."""
        rows.write.parquet(f"{run}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{run}/{name}")

    vt = _video_tag_sets(df)
    frequent = vt.groupBy("tag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_videos).select("tag")
    kept = stored(vt.join(frequent, "tag", "left_semi"), "kept")
    sizes = kept.groupBy("video_id").agg(F.count(F.lit(1)).alias("k"))
    large_ids = stored(sizes.where(F.col("k") > large_tag_set).select("video_id"), "large_ids")
    per_video = (
        kept.join(large_ids, "video_id", "left_anti")
        .groupBy("video_id")
        .agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    )
    seen = _pairs_in(per_video).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_ordinary"))
    large_videos = large_ids.count()
    if large_videos == 0:
        return seen.where(F.col("n_ordinary") >= min_videos).select("tag_a", "tag_b", F.col("n_ordinary").alias("videos"))
    # A pair that lacks more videos than there are large ones cannot be in the result.
    seen = stored(seen.where(F.col("n_ordinary") >= min_videos - large_videos), "seen")
    large = stored(kept.join(large_ids, "video_id", "left_semi"), "large")
    holders = large.groupBy("tag").agg(F.count(F.lit(1)).alias("holders"))
    # Large videos' share of pairs seen in ordinary videos.  A tag that many
    # large videos hold is dealt by video into slices of about SLICE_VIDEOS.
    slices = holders.select(F.col("tag").alias("tag_a"), "holders", F.ceil(F.col("holders") / slice_videos).cast("int").alias("slices"))
    first = large.select("video_id", F.col("tag").alias("tag_a")).join(slices, "tag_a")
    first = first.select("video_id", "tag_a", F.pmod(F.xxhash64("video_id"), F.col("slices")).cast("int").alias("slice"))
    second = large.select("video_id", F.col("tag").alias("tag_b"))
    checked = (
        seen.join(slices, "tag_a")
        .where(F.col("n_ordinary") + F.col("holders") >= min_videos)
        .select("tag_a", "tag_b", "n_ordinary", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
        .join(first, ["tag_a", "slice"])
        .join(second, ["video_id", "tag_b"], "left_semi")
        .groupBy("tag_a", "tag_b", "n_ordinary")
        .agg(F.count(F.lit(1)).alias("n_large"))
    )
    # Pairs only large videos can carry: both tags in at least min_videos of them.
    common = holders.where(F.col("holders") >= min_videos).select("tag")
    large_only = _block_pairs(large.join(common, "tag", "left_semi")).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_large"))
    # The count over all videos is the highest: the others leave out the ordinary or the large ones.
    counts = (
        seen.select("tag_a", "tag_b", F.col("n_ordinary").alias("videos"))
        .unionByName(checked.select("tag_a", "tag_b", (F.col("n_ordinary") + F.col("n_large")).alias("videos")))
        .unionByName(large_only.select("tag_a", "tag_b", F.col("n_large").alias("videos")))
    )
    return counts.where(F.col("videos") >= min_videos).groupBy("tag_a", "tag_b").agg(F.max("videos").alias("videos"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Iterative minimum-label propagation on an edge list with shortcutting:
    each round every node takes the smallest label among itself and its
    neighbours (a join and a keyed aggregate), then the label of its label
    (pointer jumping), which shortens long chains.  Lineage is cut each round
    with a reliable checkpoint in the session's checkpoint folder, and the
    loop runs until no label changes, which the driver learns from one small
    count per round.  The result does not depend on edge order.
    """
    work_root(spark)  # makes sure a checkpoint folder is set
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("label")).withColumnRenamed("src", "node")
    labels = labels.checkpoint()
    while True:
        incoming = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nbr")
        )
        stepped = labels.join(incoming.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nbr", "label")).alias("label"), F.col("label").alias("old")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        updated = (
            stepped.join(hop, "label", "left")
            .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            return labels


def tag_components(spark: SparkSession, df: DataFrame, min_videos: int = 3) -> DataFrame:
    """Topics: connected components of tags linked by ≥ ``min_videos`` shared videos."""
    edges = tag_pairs(df, min_videos).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    labels = connected_components(spark, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("tag"), F.col("label").alias("component"), "component_size"
    )


def tag_lifecycle(df: DataFrame) -> DataFrame:
    """First and last trending day of each tag per region, days in use and videos.

    Rows need a video id and a parsed trending date; a tag is in use on a day
    when a row of that day carries it.  Distinct (region, tag, video, day)
    uses are built first, so each count is over de-duplicated rows.
    """
    from trendlake.functions.dates import trending_day
    from trendlake.functions.tags import tag_list

    day = trending_day("trending_date")
    uses = (
        df.where(F.col("video_id").isNotNull() & day.isNotNull())
        .select("region", "video_id", day.alias("day"), F.explode(tag_list("tags")).alias("tag"))
        .distinct()
    )
    return uses.groupBy("region", "tag").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("day").alias("days"),
        F.count_distinct("video_id").alias("videos"),
    )
