"""Byte-level BPE encoding and decoding with recursive queries in each task.

A vocabulary file gives a rank to each token.  Encoding splits a text by the
vocabulary's pattern and contracts each word's bytes: among the neighbouring
pairs whose joined bytes are a token, the pair of lowest rank (the leftmost of
equals) becomes that token, until no such pair is left.  An in-process DuckDB
does this for all new words of a batch at once: a recursive query joins
token-position rows with the table of merges.  Decoding joins ids with the
vocabulary and concatenates their bytes in order.

Each distinct piece of text is encoded once per worker process and then looked
up.  The recursion keeps all its steps, which grow with the square of a word's
length, so words of over ``LONGEST`` bytes (unbroken runs of letters or signs,
as in scripts without spaces) are first cut wherever no token could reach over.
Parts that are still longer, which takes runs without any meaning, are
encoded by tiktoken from the same ranks, with the same result.

Ids are held as binary columns of little-endian unsigned 32-bit integers.
Null and empty texts have no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from trendlake.llm.texts import PieceCache, from_texts

# White space and the split pattern of the vocabulary files, white space written out.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS = regex.compile(PATTERN.replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
LONGEST = 256
TEXT_BYTES = 1_000_000  # texts encoded at a time; with the limits below this bounds a worker's memory
CONTRACTED_AT_ONCE = 10_000
DECODED_AT_ONCE = 200_000
KEPT_WORDS = 400_000
KEPT_PIECES = 300_000

ENCODE_SQL = """
WITH RECURSIVE state(step, word, pos, token, stop) AS (
  SELECT 0, word, pos, token, pos + 1 FROM bytes
  UNION ALL
  SELECT s.step + 1, s.word, s.pos,
         CASE WHEN s.pos = best.pos THEN best.merged ELSE s.token END,
         CASE WHEN s.pos = best.pos THEN best.stop ELSE s.stop END
  FROM state s JOIN (
    SELECT a.word, min(merged) AS merged,
           arg_min(a.pos, merged::BIGINT << 32 | a.pos) AS pos,
           arg_min(b.pos, merged::BIGINT << 32 | a.pos) AS gone,
           arg_min(b.stop, merged::BIGINT << 32 | a.pos) AS stop
    FROM state a JOIN state b ON a.word = b.word AND a.stop = b.pos
    JOIN merges ON a.token = merges.first AND b.token = merges.second
    GROUP BY a.word
  ) best ON s.word = best.word
  WHERE s.pos <> best.gone
)
SELECT word, list(token ORDER BY pos) AS tokens
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT text, string_agg(hex, '' ORDER BY pos) AS hex
FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a vocabulary file with their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class Codec:
    """One vocabulary in an in-process database."""

    def __init__(self, path: str):
        self.ranks = ranks = read_ranks(path)
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._fill("merges", dict(zip(("first", "second", "merged"), np.array(merges, dtype=np.int32).T, strict=True)))
        self._fill("vocabulary", {"token": np.array(list(ranks.values()), dtype=np.int32), "hex": [t.hex() for t in ranks]})
        self.words: dict[bytes, bytes] = {}  # ids of words seen, which come with ever new punctuation
        self.cache = PieceCache(self.encode_pieces, KEPT_PIECES)

    def _fill(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    @cached_property
    def library(self) -> tiktoken.Encoding:
        return rank_encoding(self.ranks)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [[w.encode() for w in WORDS.findall(p)] for p in pieces]
        ids = self.words
        if len(ids) > KEPT_WORDS:
            ids.clear()
        new = set().union(*split) - ids.keys()
        cut = {word: self.independent_parts(word) for word in new if len(word) > LONGEST}
        contract = []
        for word in sorted((new - cut.keys()).union(*cut.values()) - ids.keys()):
            if word in self.ranks:
                ids[word] = self.ranks[word].to_bytes(4, "little")
            elif len(word) > LONGEST:
                cut[word] = []
            else:
                contract.append(word)
        for start in range(0, len(contract), CONTRACTED_AT_ONCE):
            run = contract[start : start + CONTRACTED_AT_ONCE]
            ids.update(zip(run, self.contract(run), strict=True))
        whole = {part: np.array(self.library._encode_single_piece(part), "<u4").tobytes() for part, parts in cut.items() if not parts}
        whole |= {word: b"".join(whole.get(p) or ids[p] for p in parts) for word, parts in cut.items() if parts}
        return [b"".join(whole.get(w) or ids[w] for w in words) for words in split]

    @cached_property
    def beginnings(self) -> set[bytes]:
        return {token[:end] for token in self.ranks for end in range(2, len(token) + 1)}

    def independent_parts(self, word: bytes) -> list[bytes]:
        """``word`` cut at each place that no token found in it reaches over, so no merge can either."""
        parts, start, reach = [], 0, 0
        for at in range(len(word)):
            if at == reach and at:
                parts.append(word[start:at])
                start = at
            reach, end = max(reach, at + 1), at + 2
            while end <= len(word) and (found := word[at:end]) in self.beginnings:
                if found in self.ranks:
                    reach = max(reach, end)
                end += 1
        return [*parts, word[start:]]

    def contract(self, words: list[bytes]) -> list[bytes]:
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
            "token": self.single[np.frombuffer(b"".join(words), np.uint8)],
        }
        self.db.register("bytes", pa.table(rows))
        tokens = self.db.sql(ENCODE_SQL).to_arrow_table().column("tokens").combine_chunks()
        flat, ends = tokens.flatten().to_numpy().astype("<u4").tobytes(), 4 * np.cumsum(pc.list_value_length(tokens).to_numpy())
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def decode(self, texts: list[bytes | None]) -> list[bytes]:
        """Bytes of each text's ids; long texts are decoded in runs of ``DECODED_AT_ONCE`` ids."""
        ids = np.frombuffer(b"".join(t or b"" for t in texts), "<u4").astype(np.int32)
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t or b"") // 4 for t in texts])
        out: list[list[bytes]] = [[] for _ in texts]
        for start in range(0, len(ids), DECODED_AT_ONCE):
            run = slice(start, start + DECODED_AT_ONCE)
            self.db.register("ids", pa.table({"text": owner[run], "pos": np.arange(len(ids[run]), dtype=np.int32), "token": ids[run]}))
            for text, found in self.db.execute(DECODE_SQL).fetchall():
                out[text].append(bytes.fromhex(found))
        return [b"".join(parts) for parts in out]


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The vocabulary of ``path``; a worker process keeps it, and its encoded pieces, for its next task."""
    return Codec(path)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``ids``; ``vocabulary`` is the path of a rank file on every machine."""
    return from_texts(docs, lambda texts: [codec(vocabulary).cache.ids(texts)], "ids binary", limit=TEXT_BYTES)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``tokens`` with the column ``ids`` replaced by ``decoded``, the bytes they stand for."""
    return from_texts(tokens, lambda ids: [codec(vocabulary).decode(ids)], "decoded binary", text="ids", limit=TEXT_BYTES)
