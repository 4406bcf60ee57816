"""Quality rules on whole texts: word counts, repetition and compression bands.

The base rules reject texts of fewer than 50 words and texts in which over
half of the words lie in three-word windows that occur twice or more.

Compression bands judge the rest.  A text's ratio is its bytes over its bytes
after zstandard compression.  Prose of one length falls in a narrow band of
ratios that moves up with length, because longer texts give the compressor
more to refer back to.  A ratio above the band means repetitive text, one
below it means text without structure (random characters, encoded data).  The
same test on fixed chunks catches long texts that are mostly such filler
though their whole ratio is ordinary: they fail if more than half of their
full chunks fall outside the chunk band.

Null and empty texts have no words and fail the base rules.  Words are runs of
characters other than ASCII white space; repeated rows get equal results.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from trendlake.llm.texts import from_texts

# Least bytes of a text, lowest and highest ratio it may have.
BANDS = ((16_384, 1.4, 5.0), (4_096, 1.4, 4.0), (512, 1.2, 3.5), (0, 0.0, 3.0))
CHUNK_BYTES = 4_096
CHUNK_BAND = (1.4, 4.0)
SPACE = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, odd_chunks double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def compression(data: bytes, pack: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its full chunks outside the chunk band."""
    if not data:
        return 0.0, 0.0
    ratio = len(data) / len(pack.compress(data))
    low, high = CHUNK_BAND
    odd = full = 0
    for start in range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES):
        full += 1
        odd += not low <= CHUNK_BYTES / len(pack.compress(data[start : start + CHUNK_BYTES])) <= high
    return ratio, odd / full if full else 0.0


class Verdict(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    ratio: float
    odd_chunks: float


def judge(text: str | None, pack: zstandard.ZstdCompressor) -> Verdict:
    """Counts, verdicts and ratios of one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio, odd = compression(data, pack)
    low, high = next((low, high) for least, low, high in BANDS if len(data) >= least)
    return Verdict(
        len(words),
        len(text) - (len(data) - len(data.translate(None, SPACE))),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed and low <= ratio <= high and odd <= 0.5,
        ratio,
        odd,
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``text`` replaced by counts, verdicts and ratios (see ``FIELDS``)."""

    def compute(texts: list[str | None]) -> list:
        pack = zstandard.ZstdCompressor(level=3)
        return list(zip(*(judge(t, pack) for t in texts)))

    return from_texts(docs, compute, FIELDS)
