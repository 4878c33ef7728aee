"""Byte-level BPE encoding and decoding with recursive SQL.

Every task runs an in-memory DuckDB over the words it meets. A word starts as one row
for each byte: its token and the token that follows. A recursive query joins these rows
with the merge table, takes the pair of the least rank in each word (the leftmost of
equal ones), contracts it, and goes on until no pair of a word can be merged. Decoding
joins token rows with the vocabulary and puts their bytes together in order.

A word is a match of the vocabulary's split pattern. Texts are first cut before white
space, where a word always ends, and each distinct stretch is encoded once and
remembered. Null counts as empty text; an empty text has no ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabularies of this kind split a text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_STRETCH = re.compile(r"\s*\S+|\s+")
#: Separators that Python counts as white space and the pattern does not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Stretches and words that a worker remembers at a time; past it, the memory starts anew.
_REMEMBERED = 1_500_000

#: Rounds of merging that one query makes at most, as it holds the rows of all its rounds.
_ROUNDS = 64

_MERGE_WORDS = f"""
WITH RECURSIVE merging(round, word, place, token) AS (
    SELECT 0, word, place, token FROM letters
  UNION ALL (
    WITH pairs AS (
        SELECT word, place, token, lead(token) OVER along AS next_token, lead(place) OVER along AS next_place
        FROM merging WHERE round < {_ROUNDS} WINDOW along AS (PARTITION BY word ORDER BY place)
    ),
    -- The least rank, then the leftmost place, and the place that the merge takes in.
    best AS (
        SELECT word, min((merged::BIGINT << 46) | (place::BIGINT << 23) | next_place) AS choice
        FROM pairs JOIN merges ON merges.pair = ((token::BIGINT << 32) | next_token)
        GROUP BY word
    )
    SELECT round + 1, word, place, CASE WHEN place = ((choice >> 23) & 8388607) THEN (choice >> 46)::INT ELSE token END
    FROM merging JOIN best USING (word)
    WHERE place <> (choice & 8388607)
  )
),
last_round AS (SELECT word, max(round) AS round FROM merging GROUP BY word)
SELECT word, place, token, round = {_ROUNDS} AS unfinished
FROM merging JOIN last_round USING (word, round)
"""

#: One thread runs it, so the aggregate sees the rows in their order.
_DECODE = """
SELECT text, from_hex(string_agg(bytes, '')) AS bytes
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (token) ORDER BY place)
GROUP BY text
"""


def read_rank_file(path: str) -> bytes:
    """The contents of a rank file, to be sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class SqlTokenizer:
    """A vocabulary's merge table in DuckDB, and the queries that encode and decode with it."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.letters = np.array([ranks[bytes([byte])] for byte in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB", "temp_directory": ""})
        self._table("merges_in", pair=np.array([p for p, _ in pairs]), merged=np.array([m for _, m in pairs], dtype=np.int32))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges_in")
        self._table("vocabulary_in", token=np.array(list(ranks.values()), dtype=np.int32), bytes=[t.hex() for t in ranks])
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary_in")

    def _table(self, name: str, **columns) -> None:
        self.db.register(name, pa.table(columns))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of every word, as little-endian unsigned 32-bit numbers."""
        if not words:
            return []
        data = [word.encode("utf-8", "surrogatepass") for word in words]
        sizes = np.fromiter(map(len, data), dtype=np.int64, count=len(data))
        starts = np.cumsum(sizes) - sizes
        self._table(
            "letters",
            word=np.repeat(np.arange(len(words), dtype=np.int32), sizes),
            place=(np.arange(sizes.sum()) - np.repeat(starts, sizes)).astype(np.int32),
            token=self.letters[np.frombuffer(b"".join(data), dtype=np.uint8)],
        )
        done = []
        while True:
            found = self.db.execute(_MERGE_WORDS).fetchnumpy()
            more = found.pop("unfinished")
            done.append({name: column[~more] for name, column in found.items()})
            if not more.any():
                break
            self._table("letters", **{name: column[more] for name, column in found.items()})
        word, place, token = (np.concatenate([part[name] for part in done]) for name in ("word", "place", "token"))
        ids = token[np.argsort(word.astype(np.int64) << 32 | place)].astype("<u4").tobytes()
        bounds = [0, *(np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()]
        return [ids[start:end] for start, end in pairwise(bounds)]

    def _learn(self, stretches: set[str]) -> None:
        words = {stretch: self.split.findall(stretch) for stretch in stretches}
        known = self.known
        fresh = list({word for each in words.values() for word in each if word not in known})
        known.update(zip(fresh, self.encode_words(fresh), strict=True))
        for stretch, each in words.items():
            if len(each) > 1:
                known[stretch] = b"".join([known[word] for word in each])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit numbers."""
        split = [[text] if _ODD_SPACE.search(text) else _STRETCH.findall(text) for text in texts]
        known = self.known
        if len(known) > _REMEMBERED:
            known.clear()
        self._learn(set().union(*split).difference(known))
        return [b"".join(map(known.__getitem__, each)) for each in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that every row of ids stands for."""
        sizes = [len(each) // 4 for each in ids]
        tokens = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
        self._table(
            "tokens",
            text=np.repeat(np.arange(len(ids), dtype=np.int32), sizes),
            place=np.arange(len(tokens), dtype=np.int64),
            token=tokens,
        )
        found = self.db.execute(_DECODE).fetchall()
        out = [b""] * len(ids)
        for text, data in found:
            out[text] = data
        return out


def _groups(values: list, size: int) -> Iterator[slice]:
    """Consecutive slices of about ``size`` characters or bytes in all, one value at least."""
    start = total = 0
    for i, value in enumerate(values):
        if total and total + len(value) > size:
            yield slice(start, i)
            start, total = i, 0
        total += len(value)
    if start < len(values):
        yield slice(start, len(values))


@cache
def _tokenizer(rank_file_data: bytes) -> SqlTokenizer:
    """One tokenizer for all tasks of a worker process, with the words it remembers."""
    return SqlTokenizer(parse_ranks(rank_file_data))


def _encoded(tokenizer: SqlTokenizer, texts: list[str]) -> Iterator[bytes]:
    for part in _groups(texts, 1_000_000):
        yield from tokenizer.encode(texts[part])


def encode_text(text: Column | str, rank_file: str) -> Column:
    """The ids of every text, as little-endian unsigned 32-bit numbers in a binary column."""
    data = read_rank_file(rank_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_encoded(_tokenizer(data), texts.fillna("").tolist())), dtype=object)

    return encode(text)


def decode_ids(ids: Column | str, rank_file: str) -> Column:
    """The bytes of every row of ids; null ids count as none."""
    data = read_rank_file(rank_file)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        rows = [each or b"" for each in ids]
        return pd.Series([text for part in _groups(rows, 2_000_000) for text in _tokenizer(data).decode(rows[part])], dtype=object)

    return decode(ids)


def round_trip_digests(text: Column | str, rank_file: str) -> Column:
    """Encode every text and decode its ids again, keeping digests of both.

    A struct of ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes). One pass holds a few texts' ids at a time.
    """
    data = read_rank_file(rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tokenizer, values, rows = _tokenizer(data), texts.fillna("").tolist(), []
        for part in _groups(values, 1_000_000):
            ids = tokenizer.encode(values[part])
            for each, decoded in zip(ids, tokenizer.decode(ids), strict=True):
                numbers = " ".join(map(str, np.frombuffer(each, "<u4").tolist()))
                rows.append((len(each) // 4, hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
