"""Reports over daily trending statistics.

Most questions are about *video-days*: a (region, video_id, date) with the
largest views among its rows.  Raw rows are first reduced to video-days by a
hash aggregate, which Spark combines on the map side, so a key repeated many
times (re-crawls, exact repeats, an id such as ``#NAME?`` shared by many
videos) costs one row per task before the shuffle.  Windows then run only on
video-days keyed by (region, video_id), whose size is bounded by the number
of calendar days, never on raw rows.

Orderings that break ties by "latest landed_at, then largest views (nulls
lowest), then smallest text" are expressed as ``min`` of a struct of keys,
which is also a partial (map-side) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.dates import publish_instant, trending_day, utc_date
from trendlake.functions.text import VIDEO_ID_PATTERN, channel_key
from trendlake.operators.ranking import rank_within_groups

_LONG_MAX = 9223372036854775807
# Salt buckets used to pre-select top rows before a per-day ranking.
TOP_SALT = 64


def _day() -> Column:
    return trending_day("trending_date")


def _days_since_epoch(d: Column) -> Column:
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def with_day(df: DataFrame) -> DataFrame:
    """Adds ``day``: the parsed trending date (null when unparseable)."""
    return df.withColumn("day", _day())


def video_days(df: DataFrame) -> DataFrame:
    """One row per (region, video_id, day) with a parsed day.

    ``views`` is the largest non-null views of its rows; ``category_id`` the
    smallest non-null category id.
    """
    return (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("region", "video_id", "day")
        .agg(F.max("views").alias("views"), F.min("category_id").alias("category_id"))
    )


# ---------------------------------------------------------------- volumes


def rows_per_region(df: DataFrame) -> DataFrame:
    return df.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos")
    )


def daily_trending_volume(df: DataFrame) -> DataFrame:
    return (
        with_day(df)
        .where(F.col("day").isNotNull())
        .groupBy("region", F.col("day").alias("trending_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("video_id").alias("videos"))
    )


def late_arrival_report(df: DataFrame) -> DataFrame:
    delay = F.datediff(utc_date("landed_at"), F.col("day"))
    return (
        with_day(df)
        .withColumn("delay", delay)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("day").alias("dated_rows"),
            F.count_if(F.col("delay") > 1).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
        )
    )


def missing_trending_days(df: DataFrame) -> DataFrame:
    """Calendar days inside each region's covered period with no rows.

    The calendar is generated per region from its first and last day (one
    row per day), then the days present are removed by an anti join on
    (region, day), an equi-join that shuffles only distinct days.
    """
    present = with_day(df).where(F.col("day").isNotNull()).select("region", "day").distinct()
    bounds = present.groupBy("region").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select("region", F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(present, ["region", "day"], "left_anti").select(
        "region", F.col("day").alias("missing_date")
    )


# ---------------------------------------------------------------- per video


def video_trending_summary(df: DataFrame) -> DataFrame:
    d = F.col("day")
    latest_key = F.struct(
        d.isNull().cast("int").alias("k0"),
        F.coalesce(-_days_since_epoch(d), F.lit(0)).alias("k1"),
        (-F.unix_micros("landed_at")).alias("k2"),
        F.col("title").isNull().cast("int").alias("k3"),
        F.col("title").alias("title"),
    )
    return (
        with_day(df)
        .where(F.col("video_id").isNotNull())
        .groupBy("region", "video_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count_distinct("day").alias("trending_days"),
            F.max("views").alias("peak_views"),
            F.min(latest_key)["title"].alias("latest_title"),
        )
    )


def trending_streaks(df: DataFrame) -> DataFrame:
    """Maximal runs of consecutive trending days per (region, video).

    Consecutive days share ``day - row_number``; the window is keyed by
    (region, video_id) over distinct days, so its size is bounded by the
    calendar.
    """
    days = (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
        .select("region", "video_id", "day")
        .distinct()
    )
    w = Window.partitionBy("region", "video_id").orderBy("day")
    grouped = days.withColumn("grp", F.date_sub("day", F.row_number().over(w)))
    return grouped.groupBy("region", "video_id", "grp").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date")
    ).select(
        "region",
        "video_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
    )


def daily_view_gains(df: DataFrame) -> DataFrame:
    """Each video-day's views and the gain since the video's previous trending day.

    The day's row is the one with the latest landed_at, then the largest
    views (null lowest).
    """
    pick = F.max_by(
        "views",
        F.struct(F.col("landed_at"), F.col("views").isNotNull().cast("int"), F.coalesce("views", F.lit(0))),
    )
    per_day = (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("region", "video_id", "day")
        .agg(pick.alias("views"))
    )
    w = Window.partitionBy("region", "video_id").orderBy("day")
    return per_day.select(
        "region",
        "video_id",
        F.col("day").alias("trending_date"),
        "views",
        F.lag("day").over(w).alias("prev_date"),
        (F.col("views") - F.lag("views").over(w)).alias("views_gain"),
    )


def title_changes(df: DataFrame) -> DataFrame:
    d = F.col("day")
    order_key = F.struct(
        d.isNull().cast("int").alias("k0"),
        F.coalesce(_days_since_epoch(d), F.lit(0)).alias("k1"),
        F.unix_micros("landed_at").alias("k2"),
        F.col("title").alias("title"),
    )
    return (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("region", "video_id")
        .agg(
            F.count_distinct("title").alias("distinct_titles"),
            F.min(order_key)["title"].alias("first_title"),
            F.max(order_key)["title"].alias("last_title"),
        )
        .where(F.col("distinct_titles") > 1)
    )


def removed_videos(df: DataFrame) -> DataFrame:
    flagged = F.coalesce(F.col("video_error_or_removed"), F.lit(False))
    latest = F.max(F.when(F.col("day").isNotNull(), F.struct("day", "views")))
    return (
        with_day(df)
        .where(F.col("video_id").isNotNull())
        .groupBy("region", "video_id")
        .agg(
            F.count_if(flagged).alias("flagged_rows"),
            F.min(F.when(flagged, F.col("day"))).alias("first_flagged_date"),
            latest["views"].alias("last_views"),
        )
        .where(F.col("flagged_rows") > 0)
    )


def dimension_key() -> Column:
    """Ordering struct whose minimum is a video's latest row (see :func:`video_dimension`)."""

    def nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull().cast("int"), F.col(c)]

    return F.struct(
        (-F.unix_micros("landed_at")).alias("k0"),
        F.col("region").alias("k1"),
        F.coalesce(-F.col("views"), F.lit(_LONG_MAX)).alias("k2"),
        *[c.alias(f"k{3 + i}") for i, c in enumerate(
            nulls_last("title") + nulls_last("channel_title") + nulls_last("category_id") + nulls_last("publish_time")
        )],
        F.struct("title", "channel_title", "category_id", "publish_time").alias("v"),
    )


def video_summaries(df: DataFrame) -> DataFrame:
    """Mergeable per-video state: latest-row key, first/last seen and region set."""
    return (
        df.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.min(dimension_key()).alias("latest"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            F.collect_set("region").alias("region_set"),
        )
    )


def merge_video_summaries(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two per-video states: update videos seen again, insert new ones."""
    return (
        stored.unionByName(incoming)
        .groupBy("video_id")
        .agg(
            F.min("latest").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.array_distinct(F.flatten(F.collect_list("region_set"))).alias("region_set"),
        )
    )


def dimension_rows(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "video_id",
        F.col("latest.v.title").alias("title"),
        F.col("latest.v.channel_title").alias("channel_title"),
        F.col("latest.v.category_id").alias("category_id"),
        F.col("latest.v.publish_time").alias("publish_time"),
        "first_seen",
        "last_seen",
        F.size("region_set").cast("bigint").alias("regions"),
    )


def video_dimension(df: DataFrame) -> DataFrame:
    """One row per video id with the attributes of its latest row.

    Latest: latest landed_at, then smallest region, then largest views (null
    lowest), then smallest title, channel_title, category_id, publish_time
    (nulls last).  ``regions`` counts distinct regions.
    """
    return dimension_rows(video_summaries(df))


def publish_hour_profile(df: DataFrame) -> DataFrame:
    readable = publish_instant("publish_time").isNotNull()
    first = (
        df.where(F.col("video_id").isNotNull() & readable)
        .groupBy("region", "video_id")
        .agg(F.min("publish_time").alias("published"))
    )
    return first.groupBy("region", F.substring("published", 12, 2).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("videos")
    )


def time_to_trend(df: DataFrame) -> DataFrame:
    published = F.min(F.when(publish_instant("publish_time").isNotNull(), F.col("publish_time")))
    first_day = F.min(
        F.when(F.col("day").isNotNull(), F.struct("day", F.coalesce("category_id", F.lit(_LONG_MAX)).alias("cat")))
    )
    per_video = (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("region", "video_id")
        .agg(published.alias("published"), first_day.alias("first"))
        .where(F.col("published").isNotNull() & (F.col("first.cat") != _LONG_MAX))
        .select(
            "region",
            F.col("first.cat").alias("category_id"),
            F.datediff(F.col("first.day"), F.to_date(F.substring("published", 1, 10))).alias("lag"),
        )
    )
    return per_video.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )


def cross_region_videos(df: DataFrame) -> DataFrame:
    firsts = (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("region", "video_id")
        .agg(F.min("day").alias("first"))
    )
    return (
        firsts.groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            F.min(F.struct("first", "region")).alias("earliest"),
            F.max("first").alias("latest_first"),
        )
        .where(F.col("regions") >= 2)
        .select(
            "video_id",
            "regions",
            F.col("earliest.region").alias("first_region"),
            F.col("earliest.first").alias("first_date"),
            F.datediff("latest_first", "earliest.first").cast("int").alias("spread_days"),
        )
    )


# ---------------------------------------------------------------- channels


def channel_leaderboard(df: DataFrame) -> DataFrame:
    """Channels per region by video-days, then videos, then key.

    The per-channel aggregate is partially combined before the shuffle (a
    channel holding a tenth of all rows costs one row per task).  A region
    holds all of its channels, so the ranking uses
    :func:`~trendlake.operators.ranking.rank_within_groups`, which spreads one
    region's channels over several tasks instead of one window.
    """
    per_channel = (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("channel_title").isNotNull())
        .withColumn("channel_key", channel_key("channel_title"))
        .groupBy("region", "channel_key")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct("video_id", "day").alias("video_days"),
            F.max("views").alias("peak_views"),
        )
    )
    order = [F.desc("video_days"), F.desc("videos"), F.asc("channel_key")]
    return rank_within_groups(per_channel, ["region"], order)


def channel_name_variants(df: DataFrame) -> DataFrame:
    per_spelling = (
        df.where(F.col("channel_title").isNotNull())
        .groupBy("channel_title")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("channel_key", channel_key("channel_title"))
    )
    return (
        per_spelling.groupBy("channel_key")
        .agg(F.array_sort(F.collect_list("channel_title")).alias("variants"), F.sum("rows").alias("rows"))
        .where(F.size("variants") >= 2)
    )


# ---------------------------------------------------------------- ranks and shares


def _ranked_video_days(df: DataFrame) -> DataFrame:
    return video_days(df).where(F.col("views").isNotNull())


def top_videos_per_day(df: DataFrame, k: int = 10, salt: int = TOP_SALT) -> DataFrame:
    """Top ``k`` video-days by views (ties by video id) per (region, day).

    Two-stage top-k: each video-day is hashed into one of ``salt`` buckets
    and the top ``k`` of every (region, day, bucket) is kept first, so the
    final ranking sees at most ``k * salt`` rows per (region, day) however
    many videos trend that day.
    """
    vd = _ranked_video_days(df)
    order = [F.desc("views"), F.asc("video_id")]
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(salt))
    w1 = Window.partitionBy("region", "day", "bucket").orderBy(*order)
    pre = vd.withColumn("bucket", bucket).withColumn("r1", F.row_number().over(w1)).where(F.col("r1") <= k)
    w2 = Window.partitionBy("region", "day").orderBy(*order)
    return (
        pre.withColumn("rank", F.row_number().over(w2).cast("int"))
        .where(F.col("rank") <= k)
        .select("region", F.col("day").alias("trending_date"), "rank", "video_id", "views")
    )


def trend_rank_changes(df: DataFrame) -> DataFrame:
    """Each video-day's rank by views in its region and day, and its move.

    One region's day holds every video trending there that day, so ranks come
    from :func:`~trendlake.operators.ranking.rank_within_groups` rather than a
    window per day.  The previous day's rank is found by an equi-join on
    (region, video_id, day - 1): video-days are unique on that key, so the
    join neither fans out nor skews.
    """
    vd = _ranked_video_days(df).select("region", "video_id", "day", "views")
    ranked = rank_within_groups(vd, ["region", "day"], [F.desc("views"), F.asc("video_id")])
    prev = ranked.select(
        "region", "video_id", F.date_add("day", 1).alias("day"), F.col("rank").alias("prev_rank")
    )
    return ranked.join(prev, ["region", "video_id", "day"], "left").select(
        "region",
        F.col("day").alias("trending_date"),
        "video_id",
        "views",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )


def category_share_by_day(df: DataFrame) -> DataFrame:
    counts = (
        video_days(df)
        .where(F.col("category_id").isNotNull())
        .groupBy("region", "day", "category_id")
        .agg(F.count(F.lit(1)).alias("video_days"))
    )
    w = Window.partitionBy("region", "day")
    return counts.select(
        "region",
        F.col("day").alias("trending_date"),
        "category_id",
        "video_days",
        (F.col("video_days") / F.sum("video_days").over(w)).alias("share"),
    )


def rolling_7day_category_views(df: DataFrame) -> DataFrame:
    daily = (
        video_days(df)
        .where(F.col("category_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("region", "category_id", "day")
        .agg(F.sum("views").alias("daily_views"))
        .withColumn("n", _days_since_epoch(F.col("day")))
    )
    w = Window.partitionBy("region", "category_id").orderBy("n").rangeBetween(-6, 0)
    return daily.select(
        "region",
        "category_id",
        F.col("day").alias("trending_date"),
        "daily_views",
        F.sum("daily_views").over(w).alias("rolling_7d_views"),
    )


# ---------------------------------------------------------------- categories


def _videos_by_category(df: DataFrame) -> DataFrame:
    """One row per (region, video_id, category_id) with its largest views."""
    return (
        df.where(F.col("video_id").isNotNull() & F.col("category_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("region", "video_id", "category_id")
        .agg(F.max("views").alias("value"))
    )


PERCENTILES = (50, 90, 99)


def views_percentiles_by_category(df: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles (p50, p90, p99) of per-video peak views.

    The p-th percentile of n sorted values is the value at position
    ``ceil(p * n / 100)`` (integer arithmetic).  Positions come from
    :func:`~trendlake.operators.ranking.rank_within_groups`, so a category
    holding a large share of all videos is ranked by several tasks; only the
    three wanted positions per category are kept.
    """
    videos = _videos_by_category(df).select("category_id", "video_id", "region", "value")
    ranked = rank_within_groups(videos, ["category_id"], [F.asc("value"), F.asc("video_id"), F.asc("region")], "pos")
    counts = videos.groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"))
    targets = counts.select(
        "category_id", "videos", *[((F.col("videos") * p + 99) / 100).cast("bigint").alias(f"r{p}") for p in PERCENTILES]
    )
    hits = ranked.join(targets, "category_id").where(F.col("pos").isin(*[F.col(f"r{p}") for p in PERCENTILES]))
    return hits.groupBy("category_id", "videos").agg(
        *[F.max(F.when(F.col("pos") == F.col(f"r{p}"), F.col("value"))).alias(f"p{p}") for p in PERCENTILES]
    )


def approx_views_percentiles_by_category(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles from mergeable quantile summaries (rank error ≈ n / accuracy)."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        _videos_by_category(df)
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("videos"), q.alias("q"))
        .select(
            "category_id",
            "videos",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def disabled_features_share(df: DataFrame) -> DataFrame:
    per_video = (
        df.where(F.col("video_id").isNotNull() & F.col("category_id").isNotNull())
        .groupBy("region", "video_id", "category_id")
        .agg(
            F.coalesce(F.bool_or("comments_disabled"), F.lit(False)).alias("c"),
            F.coalesce(F.bool_or("ratings_disabled"), F.lit(False)).alias("r"),
        )
    )
    return per_video.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg(F.col("c").cast("double")).alias("comments_off_share"),
        F.avg(F.col("r").cast("double")).alias("ratings_off_share"),
    )


def engagement_by_category_region(df: DataFrame) -> DataFrame:
    views = F.sum("views")
    return (
        df.where(F.col("category_id").isNotNull())
        .groupBy("region", "category_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("video_id").alias("videos"),
            views.alias("total_views"),
            F.sum("likes").alias("likes"),
            F.sum("dislikes").alias("dislikes"),
            F.sum("comment_count").alias("comments"),
        )
        .select(
            "region",
            "category_id",
            "rows",
            "videos",
            "total_views",
            _ratio("likes", "total_views").alias("likes_per_view"),
            _ratio("dislikes", "total_views").alias("dislikes_per_view"),
            _ratio("comments", "total_views").alias("comments_per_view"),
        )
    )


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def regional_engagement(analytics: DataFrame) -> DataFrame:
    """Ratios of sums per region (not means of ratios); null for zero views."""
    return (
        analytics.groupBy("region")
        .agg(
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("dislikes").alias("total_dislikes"),
            F.sum("comment_count").alias("total_comments"),
        )
        .select(
            "region",
            "total_views",
            "total_likes",
            "total_dislikes",
            "total_comments",
            F.when(F.col("total_views") != 0, _ratio("total_likes", "total_views")).alias("likes_per_view"),
            F.when(F.col("total_views") != 0, _ratio("total_dislikes", "total_views")).alias("dislikes_per_view"),
            F.when(F.col("total_views") != 0, _ratio("total_comments", "total_views")).alias("comments_per_view"),
        )
    )


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.where(F.col("video_id").isNotNull())
        .groupBy(*keys, "video_id")
        .agg(F.count_distinct("trending_date").alias("n_days"))
    )


def category_longevity(analytics: DataFrame) -> DataFrame:
    """How long videos of each category stay trending, ranked by mean run.

    A run is a video's number of distinct trending dates in one region and
    category (days need not be consecutive).
    """
    runs = _runs(analytics, ["region", "category_id", "category_title"])
    return (
        runs.groupBy("category_id")
        .agg(
            F.min("category_title").alias("category_title"),
            F.count(F.lit(1)).alias("video_regions"),
            F.sum("n_days").alias("total_days"),
            F.max("n_days").alias("max_days"),
        )
        .select(
            "category_id",
            "category_title",
            "video_regions",
            "total_days",
            (F.col("total_days") / F.col("video_regions")).alias("avg_days"),
            "max_days",
        )
        .orderBy(F.desc("avg_days"), "category_id")
    )


def category_longevity_by_region(enriched: DataFrame) -> DataFrame:
    runs = _runs(enriched, ["region", "category_id", "category_title"])
    return runs.groupBy("region", "category_id").agg(
        F.min("category_title").alias("category_title"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("n_days").alias("total_days"),
        (F.sum("n_days") / F.count(F.lit(1))).alias("avg_days"),
        F.max("n_days").alias("max_days"),
    ).select("region", "category_id", "category_title", "videos", "total_days", "avg_days", "max_days")


def duplicate_video_days_report(df: DataFrame) -> DataFrame:
    """Repeated (video_id, trending_date) keys and exact repeated rows per region.

    Keys are counted with a keyed aggregate.  Exact repeats need whole-row
    comparison, but only rows sharing a key and a 64-bit hash of all columns
    can be equal: rows are first counted per (key, hash), which moves only
    keys and hashes, and just the rows of groups with two or more members are
    compared column by column (nulls equal to nulls).  The candidate groups
    are small next to the table, so full rows are never shuffled wholesale.
    """
    key = ["region", "video_id", "trending_date"]
    rows = df.where(F.col("video_id").isNotNull()).withColumn("_h", F.xxhash64(*[F.col(c) for c in df.columns]))
    per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy("region").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )
    same_hash = (
        rows.groupBy(*key, "_h")
        .agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("m") > 1)
        .select(*[F.col(c).alias(f"_k_{c}") for c in [*key, "_h"]])
    )
    # Null-safe: a key may hold a null trending_date.
    match = F.lit(True)
    for c in [*key, "_h"]:
        match = match & rows[c].eqNullSafe(same_hash[f"_k_{c}"])
    candidates = rows.join(same_hash, match, "left_semi").drop("_h")
    repeats = (
        candidates.groupBy(*candidates.columns)
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("region")
        .agg(F.sum(F.col("c") - 1).alias("exact_repeats"))
    )
    return keys.join(repeats, "region", "left").select(
        "region",
        "rows",
        "keys",
        "repeated_keys",
        (F.col("rows") - F.col("keys")).alias("extra_rows"),
        F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("bigint").alias("exact_repeats"),
    )


def monthly_category_engagement(df: DataFrame) -> DataFrame:
    """Engagement ratios per region, trending month and category.

    Rows need a category id and a parsed trending date; ratios are ratios of
    sums of non-null counters, null when the month's views are 0 or null.
    """
    return (
        with_day(df)
        .where(F.col("category_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("region", F.date_format("day", "yyyy-MM").alias("month"), "category_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("video_id").alias("videos"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("likes"),
            F.sum("dislikes").alias("dislikes"),
            F.sum("comment_count").alias("comments"),
        )
        .select(
            "region",
            "month",
            "category_id",
            "rows",
            "videos",
            "total_views",
            _ratio("likes", "total_views").alias("likes_per_view"),
            _ratio("dislikes", "total_views").alias("dislikes_per_view"),
            _ratio("comments", "total_views").alias("comments_per_view"),
        )
    )


def channel_category_mix(df: DataFrame) -> DataFrame:
    """Each channel's trending video-days per category, and their share.

    A channel is its normalised key within a region.  The unit is a distinct
    (video_id, trending day, category_id) of the channel; share is the
    category's units over all of the channel's units, so shares of a channel
    add up to 1.  The channel totals are a keyed aggregate joined back, never
    a window over a region.
    """
    units = (
        with_day(df)
        .where(
            F.col("video_id").isNotNull()
            & F.col("channel_title").isNotNull()
            & F.col("category_id").isNotNull()
            & F.col("day").isNotNull()
        )
        .select("region", channel_key("channel_title").alias("channel_key"), "category_id", "video_id", "day")
        .distinct()
    )
    per_category = units.groupBy("region", "channel_key", "category_id").agg(F.count(F.lit(1)).alias("video_days"))
    totals = per_category.groupBy("region", "channel_key").agg(F.sum("video_days").alias("total"))
    return per_category.join(totals, ["region", "channel_key"]).select(
        "region", "channel_key", "category_id", "video_days", (F.col("video_days") / F.col("total")).alias("share")
    )


# Outliers need this many rated videos in their (region, category) and this
# many population standard deviations from its mean likes per view.
OUTLIER_MIN_VIDEOS = 30
OUTLIER_Z = 3.0


def engagement_outliers(df: DataFrame, min_videos: int = OUTLIER_MIN_VIDEOS, z: float = OUTLIER_Z) -> DataFrame:
    """Videos whose likes per view stand far from their region and category.

    Each (region, video_id) is taken at its peak row (largest views, then
    likes, then category id) among rows with an id, a category, positive
    views, non-null likes and ratings enabled (disabled ratings carry 0 likes
    and would look like outliers).  The mean and population standard deviation
    of likes per view per (region, category) are partially aggregated before
    the shuffle, so a category holding most rows is no single task; the
    one-row-per-group result is joined back to the videos.
    """
    rated = df.where(
        F.col("video_id").isNotNull() & F.col("category_id").isNotNull() & (F.col("views") > 0)
        & F.col("likes").isNotNull() & ~F.coalesce(F.col("ratings_disabled"), F.lit(False))
    )
    peak = rated.groupBy("region", "video_id").agg(F.max(F.struct("views", "likes", "category_id")).alias("p"))
    videos = peak.select(
        "region", "video_id", F.col("p.category_id").alias("category_id"), F.col("p.views").alias("views"),
        F.col("p.likes").alias("likes"), _ratio("p.likes", "p.views").alias("likes_per_view"),
    )
    groups = (
        videos.groupBy("region", "category_id")
        .agg(
            F.count(F.lit(1)).alias("category_videos"),
            F.avg("likes_per_view").alias("category_mean"),
            F.stddev_pop("likes_per_view").alias("category_stddev"),
        )
        .where((F.col("category_videos") >= min_videos) & (F.col("category_stddev") > 0))
    )
    score = (F.col("likes_per_view") - F.col("category_mean")) / F.col("category_stddev")
    return (
        videos.join(groups, ["region", "category_id"])
        .withColumn("z_score", score)
        .where(F.abs(F.col("z_score")) >= z)
        .select(
            "region", "category_id", "video_id", "views", "likes", "likes_per_view",
            "category_videos", "category_mean", "category_stddev", "z_score",
        )
    )


# A well-formed video id: eleven letters, digits, '-' or '_'.


def region_overlap(df: DataFrame) -> DataFrame:
    """How much each pair of regions shares its trending videos, and who lists them first.

    Rows with a well-formed video id and a parsed day give each (region,
    video) its first trending day, a keyed aggregate.  A self-join on the
    video pairs its regions (a < b); a video meets at most one row per other
    region, so the join grows with the number of regions, never with how
    often a video or id repeats.  Per pair: videos trending in each region,
    shared videos, their Jaccard share, and how many shared videos trended
    first in a, first in b, or on the same day.
    """
    firsts = (
        with_day(df)
        .where(F.col("video_id").rlike(VIDEO_ID_PATTERN) & F.col("day").isNotNull())
        .groupBy("region", "video_id")
        .agg(F.min("day").alias("first"))
    )
    a = firsts.select(F.col("region").alias("region_a"), "video_id", F.col("first").alias("first_a"))
    b = firsts.select(F.col("region").alias("region_b"), "video_id", F.col("first").alias("first_b"))
    # Pairs with a <= b: the diagonal (a = b) counts each region's videos, so
    # the sizes come from the same scan and join as the shared counts.
    pairs = (
        a.join(b, "video_id")
        .where(F.col("region_a") <= F.col("region_b"))
        .groupBy("region_a", "region_b")
        .agg(
            F.count(F.lit(1)).alias("shared_videos"),
            F.count_if(F.col("first_a") < F.col("first_b")).alias("first_in_a"),
            F.count_if(F.col("first_b") < F.col("first_a")).alias("first_in_b"),
            F.count_if(F.col("first_a") == F.col("first_b")).alias("same_day"),
        )
    )
    # ``pairs`` has at most one row per pair of regions: windows over it read
    # each region's size off its diagonal row without another scan.
    own = F.max(F.when(F.col("region_a") == F.col("region_b"), F.col("shared_videos")))
    union = F.col("videos_a") + F.col("videos_b") - F.col("shared_videos")
    return (
        pairs.withColumn("videos_a", own.over(Window.partitionBy("region_a")))
        .withColumn("videos_b", own.over(Window.partitionBy("region_b")))
        .where(F.col("region_a") < F.col("region_b"))
        .select(
            "region_a", "region_b", "videos_a", "videos_b", "shared_videos",
            (F.col("shared_videos") / union).alias("jaccard"),
            "first_in_a", "first_in_b", "same_day",
        )
    )


def channel_monthly_momentum(df: DataFrame) -> DataFrame:
    """Each channel's trending video-days per region and month, against the month before.

    Distinct (region, channel, month, video, day) uses are found first, so a
    channel holding a large share of rows is split by video over many tasks;
    per-video day counts then roll up to one row per (region, channel, month).
    The previous calendar month's row is joined by key (0 when the channel did
    not trend then); only months in which the channel trends are listed.
    """
    uses = (
        with_day(df)
        .where(F.col("video_id").isNotNull() & F.col("channel_title").isNotNull() & F.col("day").isNotNull())
        .select("region", channel_key("channel_title").alias("channel_key"), F.trunc("day", "month").alias("month"), "video_id", "day")
        .distinct()
    )
    monthly = (
        uses.groupBy("region", "channel_key", "month", "video_id")
        .agg(F.count(F.lit(1)).alias("days"))
        .groupBy("region", "channel_key", "month")
        .agg(F.count(F.lit(1)).alias("videos"), F.sum("days").alias("video_days"))
    )
    before = monthly.select(
        "region", "channel_key", F.add_months("month", 1).alias("month"), F.col("video_days").alias("previous_video_days")
    )
    return (
        monthly.join(before, ["region", "channel_key", "month"], "left")
        .withColumn("previous_video_days", F.coalesce("previous_video_days", F.lit(0)))
        .select(
            "region", "channel_key", "month", "videos", "video_days", "previous_video_days",
            (F.col("video_days") - F.col("previous_video_days")).alias("video_days_change"),
        )
    )


def category_drift_videos(df: DataFrame) -> DataFrame:
    """Each change of a video's category between its trending days in a region.

    Rows with a well-formed id, a parsed day and a category give one category
    per (region, video, day): the smallest listed that day.  A window keyed by
    (region, video) and ordered by day compares each day with the video's
    previous day that had a category; its size is the number of days a video
    trends, however many times its rows repeat.
    """
    days = (
        with_day(df)
        .where(F.col("video_id").rlike(VIDEO_ID_PATTERN) & F.col("day").isNotNull() & F.col("category_id").isNotNull())
        .groupBy("region", "video_id", "day")
        .agg(F.min("category_id").alias("category_id"))
    )
    w = Window.partitionBy("region", "video_id").orderBy("day")
    return (
        days.withColumn("previous_day", F.lag("day").over(w))
        .withColumn("previous_category_id", F.lag("category_id").over(w))
        .where(F.col("previous_category_id") != F.col("category_id"))
        .select("region", "video_id", "previous_day", "day", "previous_category_id", "category_id")
    )
