"""Learning from trending statistics: category from text, next-day views, segments.

* Category prediction learns marker terms (words that almost always come
  with one category in training videos) with keyed aggregates over
  (example, term) rows, and scores held-out videos by a join and a vote per
  (example, label).  No example's text is ever collected into one row, so an
  id shared by many rows cannot overload a task.
* Next-day views are a regression of the log growth factor on features of
  the video's history, fitted with MLlib's distributed linear regression.
* Engagement segments are MLlib k-means clusters of standardised log ratios.

Held-out videos are those whose id ends in an upper-case letter A to M; they
never contribute to fitting.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.operators.trending import video_days

HELD_OUT = r"[A-M]\z"
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def is_held_out(video_id: Column | str) -> Column:
    c = F.col(video_id) if isinstance(video_id, str) else video_id
    return c.rlike(HELD_OUT)


# ---------------------------------------------------------------- category from text


TEXT_FIELDS = ("title", "tags", "description")


def _prefixed(words: Column, prefix: str) -> Column:
    return F.transform(words, lambda w: F.concat(F.lit(prefix), w))


def example_terms(df: DataFrame, fields: tuple[str, ...] = TEXT_FIELDS) -> DataFrame:
    """Distinct (region, video_id, term) over the example's text fields.

    Terms are lower-cased words of two or more letters or digits.  Words of
    titles and tags are pooled; those of descriptions have a prefix of their
    own, so prose doesn't dilute what a word says in a title or tag.
    """
    words = [_prefixed(F.split(F.lower(F.col(f)), TOKEN_SPLIT), f[0] + ":") for f in fields]
    return (
        df.where(F.col("video_id").isNotNull())
        .select("region", "video_id", F.explode(F.concat(*[F.coalesce(w, F.array()) for w in words])).alias("term"))
        .where(F.length("term") >= 4)
        .distinct()
    )


def example_labels(df: DataFrame) -> DataFrame:
    """Smallest non-null category id per (region, video_id)."""
    return (
        df.where(F.col("video_id").isNotNull())
        .groupBy("region", "video_id")
        .agg(F.min("category_id").alias("label"))
        .where(F.col("label").isNotNull())
    )


MIN_PURITY = 0.9
MIN_SUPPORT = 2


def marker_terms(terms: DataFrame, labels: DataFrame, min_purity: float = MIN_PURITY, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Terms whose training examples almost all share one category.

    Per term, examples are counted per label by a keyed aggregate; a term is
    a marker of its most frequent label when that label holds at least
    ``min_purity`` of its ``min_support`` or more examples.
    """
    per_label = terms.join(labels, ["region", "video_id"]).groupBy("term", "label").agg(F.count(F.lit(1)).alias("n"))
    per_term = per_label.groupBy("term").agg(
        F.sum("n").alias("support"),
        F.max_by("label", F.struct("n", -F.col("label"))).alias("label"),
        F.max("n").alias("top"),
    )
    return per_term.where((F.col("support") >= min_support) & (F.col("top") >= F.lit(min_purity) * F.col("support"))).select(
        "term", "label", F.col("top").alias("weight")
    )


def vote(terms: DataFrame, markers: DataFrame, fallback: int) -> DataFrame:
    """Per example, the label whose marker terms carry the most training support."""
    votes = terms.join(markers, "term").groupBy("region", "video_id", "label").agg(F.sum("weight").alias("w"))
    best = votes.groupBy("region", "video_id").agg(F.max_by("label", F.struct("w", -F.col("label"))).alias("p"))
    examples = terms.select("region", "video_id").distinct()
    return examples.join(best, ["region", "video_id"], "left").select(
        "region", "video_id", F.coalesce("p", F.lit(fallback)).cast("bigint").alias("predicted_category_id")
    )


def predict_category(df: DataFrame, fields: tuple[str, ...] = TEXT_FIELDS) -> DataFrame:
    """Predicted category of every held-out example, learned from the others.

    Marker terms are learned from training examples only; a held-out example
    takes the label its marker terms vote for, or the most frequent training
    label when it has none.
    """
    terms = example_terms(df, fields)
    labels = example_labels(df)
    train_labels = labels.where(~is_held_out("video_id"))
    test = labels.where(is_held_out("video_id")).select("region", "video_id")
    markers = marker_terms(terms, train_labels)
    # The most frequent training label: one value, for examples without markers.
    majority = train_labels.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    fallback = int(majority["label"]) if majority else 0
    predicted = vote(terms.join(test, ["region", "video_id"]), markers, fallback)
    return test.join(predicted, ["region", "video_id"], "left").select(
        "region", "video_id", F.coalesce("predicted_category_id", F.lit(fallback)).cast("bigint").alias("predicted_category_id")
    )


# ---------------------------------------------------------------- next-day views


FORECAST_FEATURES = ["log_views", "log_growth", "has_prev", "age"]


def forecast_frame(df: DataFrame) -> DataFrame:
    """One row per video-day d with views: features from days ≤ d, target views on d+1.

    Previous and next calendar days are found by equi-joins on
    (region, video_id, day ± 1); video-days are unique on that key, so the
    joins never fan out.
    """
    vd = video_days(df).where(F.col("views").isNotNull()).select("region", "video_id", "day", "views")
    first = vd.groupBy("region", "video_id").agg(F.min("day").alias("first_day"))
    prev = vd.select("region", "video_id", F.date_add("day", 1).alias("day"), F.col("views").alias("prev_views"))
    nxt = vd.select("region", "video_id", F.date_sub("day", 1).alias("day"), F.col("views").alias("next_views"))
    rows = vd.join(prev, ["region", "video_id", "day"], "left").join(nxt, ["region", "video_id", "day"], "left").join(
        first, ["region", "video_id"]
    )
    has_prev = F.col("prev_views").isNotNull() & (F.col("prev_views") > 0) & (F.col("views") > 0)
    return rows.select(
        "region",
        "video_id",
        "day",
        "views",
        "next_views",
        F.log1p(F.greatest(F.col("views"), F.lit(0))).alias("log_views"),
        F.when(has_prev, F.log(F.col("views") / F.col("prev_views"))).otherwise(F.lit(0.0)).alias("log_growth"),
        has_prev.cast("double").alias("has_prev"),
        F.datediff("day", "first_day").cast("double").alias("age"),
    )


def forecast_next_day(df: DataFrame) -> DataFrame:
    """Forecast views on d+1 for every held-out target, fitted on training videos."""
    frame = forecast_frame(df)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    train = frame.where(
        ~is_held_out("video_id") & F.col("next_views").isNotNull() & (F.col("views") > 0) & (F.col("next_views") > 0)
    ).withColumn("label", F.log(F.col("next_views") / F.col("views")))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(assembler.transform(train))
    targets = frame.where(is_held_out("video_id") & F.col("next_views").isNotNull())
    scored = model.transform(assembler.transform(targets))
    return scored.select(
        "region",
        "video_id",
        F.date_add("day", 1).alias("target_date"),
        (F.col("views") * F.exp("prediction")).cast("double").alias("predicted_views"),
    )


# ---------------------------------------------------------------- engagement segments


def engagement_segments(df: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments of videos by likes, dislikes and comments per view.

    Ratios are sums over a video's rows in a region (views > 0), taken as
    log(1 + 1000 × ratio) and standardised before clustering.
    """
    per_video = (
        df.where(F.col("video_id").isNotNull())
        .groupBy("region", "video_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.sum("dislikes").alias("dislikes"),
            F.sum("comment_count").alias("comments"),
        )
        .where(F.col("views") > 0)
    )
    ratios = per_video.select(
        "region",
        "video_id",
        (F.coalesce("likes", F.lit(0)) / F.col("views")).alias("likes_per_view"),
        (F.coalesce("dislikes", F.lit(0)) / F.col("views")).alias("dislikes_per_view"),
        (F.coalesce("comments", F.lit(0)) / F.col("views")).alias("comments_per_view"),
    )
    logs = ratios.select(
        "*",
        *[F.log1p(F.col(c) * 1000).alias(f"log_{c}") for c in ("likes_per_view", "dislikes_per_view", "comments_per_view")],
    )
    assembled = VectorAssembler(
        inputCols=["log_likes_per_view", "log_dislikes_per_view", "log_comments_per_view"], outputCol="raw"
    ).transform(logs)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "region", "video_id", F.col("segment").cast("int"), "likes_per_view", "dislikes_per_view", "comments_per_view"
    )
