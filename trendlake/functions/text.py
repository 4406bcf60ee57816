"""Text expressions: channel keys, object keys, URIs and UTF-8 checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around channel names and tags: the 29 characters for
# which Python's str.isspace() is true (tab to carriage return, the ASCII
# separators, space, next line, no-break space and the Unicode space separators).
OUTER_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A valid video id: 11 characters of the URL-safe base64 alphabet.
VIDEO_ID_PATTERN = r"^[A-Za-z0-9_-]{11}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (see ``OUTER_SPACE``)."""
    return F.btrim(_col(c), F.lit(OUTER_SPACE))


def channel_key(c: Column | str) -> Column:
    """Channel title without outer white space, lower-cased, so spellings that
    differ only in case or padding name one channel."""
    return F.lower(strip_outer_space(c))


def decode_object_key(c: Column | str) -> Column:
    """Decode a form-encoded object key as notifications carry it.

    ``+`` becomes a space, ``%XX`` the byte it names, a ``%`` not followed by
    two hex digits stays as it is, and the bytes are read as UTF-8 with U+FFFD
    for invalid sequences.  A stray ``%`` is escaped first so that the
    built-in decoder never fails.
    """
    escaped = F.regexp_replace(_col(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def object_uri(bucket: Column | str, key: Column | str, scheme: str = "s3") -> Column:
    """``<scheme>://<bucket>/<key>``."""
    return F.concat(F.lit(f"{scheme}://"), _col(bucket), F.lit("/"), _col(key))


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def region_folder(path: Column | str) -> Column:
    """Value of the ``region=xx`` folder in a path, null when there is none."""
    v = F.regexp_extract(_col(path), r"(?:^|/)region=([^/]*)/", 1)
    return F.when(_col(path).rlike(r"(?:^|/)region=[^/]*/"), v)


def utf8_text(content: Column | str) -> Column:
    """Bytes read as UTF-8; each maximal invalid subpart becomes one U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def count_substring(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle`` in ``text``."""
    removed = F.replace(text, F.lit(needle), F.lit(""))
    return ((F.length(text) - F.length(removed)) / F.lit(len(needle))).cast("bigint")


def replacement_count(content: Column | str) -> Column:
    """U+FFFD characters that decoding ``content`` as UTF-8 introduces.

    Counts U+FFFD after replacement, minus those already encoded in the bytes:
    the valid sequence EF BF BD always survives decoding as one U+FFFD.  The
    byte search runs on space-separated hex pairs so it only matches on byte
    boundaries.
    """
    raw = _col(content)
    after_decoding = count_substring(utf8_text(raw), "\ufffd")
    pairs = F.regexp_replace(F.hex(raw), "(..)", "$1 ")
    already_present = count_substring(pairs, "EF BF BD ")
    return after_decoding - already_present
