"""Tag normalisation.

The ``tags`` column holds ``"a"|"b"|...`` or ``[none]``.  A tag is one piece
between ``|`` separators, with one pair of surrounding double quotes removed,
then outer white space, then lower-cased.  Empty pieces and ``[none]`` are not
tags.  Everything stays inside Spark's higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.functions.text import strip_outer_space


def tag_list(c: Column | str) -> Column:
    """ARRAY<STRING> of normalised tags of one ``tags`` value, in order, repeats kept."""
    s = F.col(c) if isinstance(c, str) else c
    pieces = F.split(s, r"\|", -1)

    def clean(p: Column) -> Column:
        quoted = (F.length(p) >= 2) & p.startswith('"') & p.endswith('"')
        stripped = F.when(quoted, F.substring(p, F.lit(2), F.length(p) - 2)).otherwise(p)
        return F.lower(strip_outer_space(stripped))

    cleaned = F.transform(pieces, clean)
    return F.filter(cleaned, lambda t: (t != F.lit("")) & (t != F.lit("[none]")))


def video_tags(df, region: bool = True):
    """Distinct (region, video_id, tag) uses from statistics rows with a video id.

    Each row's tags are exploded and repeated uses collapse in the following
    aggregation, which Spark pre-aggregates on the map side.
    """
    keys = ["region", "video_id"] if region else ["video_id"]
    return (
        df.where(F.col("video_id").isNotNull())
        .select(*keys, F.explode(tag_list("tags")).alias("tag"))
        .distinct()
    )
