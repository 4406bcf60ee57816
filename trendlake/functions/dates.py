"""Date and time parsing as JVM-side column expressions.

Trending dates are stored as ``yy.dd.MM`` text (``20.03.02`` is 2020-02-03).
Publish times are ISO 8601 UTC text with milliseconds.  Anything else, such as
an empty value or a ``YYYY-MM-DD`` date, is unparseable and gives null rather
than an error, so dirty rows never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRENDING_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"
PUBLISH_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trending_day(c: Column | str) -> Column:
    """``yy.dd.MM`` → DATE (20yy-MM-dd); null when the text is not such a real date."""
    s = _col(c)
    iso = F.concat(F.lit("20"), F.substring(s, 1, 2), F.lit("-"), F.substring(s, 7, 2), F.lit("-"), F.substring(s, 4, 2))
    return F.when(s.rlike(TRENDING_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def publish_instant(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.fffZ`` → TIMESTAMP (UTC); null for any other text."""
    s = _col(c)
    return F.when(
        s.rlike(PUBLISH_TIME_PATTERN),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))


def day_start(c: Column | str) -> Column:
    """The instant of midnight UTC at the start of a DATE."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("bigint") * F.lit(86400))


def month_text(c: Column | str) -> Column:
    """A DATE as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")
