"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a dictionary compressor does: each phrase is the longest phrase
seen before plus one more symbol. Texts that share long passages share phrases, and
would compress well together. The phrases are hashed, and the smallest
:data:`SIGNATURE_SIZE` hashes are the fingerprint: the share of common hashes among
the smallest of two fingerprints estimates the share of common phrases.

A symbol is a word with the marks before it, so that the dictionary grows with words
and not with single letters; a run of over 16 letters is cut into several symbols, which
serves scripts without spaces. Nulls count as empty texts. An empty text
has an empty fingerprint, which is like another empty one (1) and unlike the rest (0).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.spans import code_points, span_hashes
from cartlens.llm.storage import shuffle_partitions

SIGNATURE_SIZE = 128
_SYMBOL = re.compile(r"\W{0,8}\w{1,16}|\W{1,8}")
_END: dict = {}


def parse_phrases(
    symbols: list[str], root: dict, node: dict, added: list[tuple[dict, str]] | None = None
) -> tuple[list[int], dict]:
    """Parse on from ``node`` of the phrase tree ``root``.

    Returns the places (after which symbol) at which new phrases end, and the node of
    the phrase in progress. New entries of the tree are noted in ``added``.
    """
    ends = []
    for i, symbol in enumerate(symbols, 1):
        following = node.get(symbol)
        if following is None:
            node[symbol] = _END
            if added is not None:
                added.append((node, symbol))
            ends.append(i)
            node = root
        elif following is _END:
            node[symbol] = node = {}
        else:
            node = following
    return ends, node


def _places(symbols: list[str], ends: list[int], start: int) -> np.ndarray:
    """Character places, from ``start``, of the symbols after which phrases end."""
    widths = np.fromiter(map(len, symbols), dtype=np.int64, count=len(symbols))
    return start + np.cumsum(widths)[np.asarray(ends, dtype=np.int64) - 1]


def _signature(text: str, ends: np.ndarray) -> np.ndarray:
    """The smallest phrase hashes (32 bits each), ascending."""
    if not len(ends):
        return np.empty(0, dtype=np.uint32)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    hashes = (span_hashes(code_points(text), starts, ends) >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > SIGNATURE_SIZE:
        hashes = np.partition(hashes, SIGNATURE_SIZE - 1)[:SIGNATURE_SIZE]
    return np.unique(hashes)


def fingerprint(text: str) -> np.ndarray:
    """The fingerprint of one text."""
    symbols = _SYMBOL.findall(text)
    root: dict = {}
    return _signature(text, _places(symbols, parse_phrases(symbols, root, root)[0], 0))


def fingerprint_with_edit(text: str, edited: str, common: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of two texts that share their first ``common`` characters.

    The shared part is parsed once. Both results equal those of :func:`fingerprint`.
    """
    whole = _SYMBOL.findall(text)
    bounds = np.cumsum(np.fromiter(map(len, whole), dtype=np.int64, count=len(whole)))
    # A symbol that touches the cut may read on into the changed part, so both texts start anew there.
    shared = int(np.searchsorted(bounds, common))
    start = int(bounds[shared - 1]) if shared else 0
    root: dict = {}
    head, node = parse_phrases(whole[:shared], root, root)
    head_places = _places(whole[:shared], head, 0)
    added: list[tuple[dict, str]] = []
    own_ends, _ = parse_phrases(whole[shared:], root, node, added)
    mark = _signature(text, np.concatenate([head_places, _places(whole[shared:], own_ends, start)]))
    for parent, symbol in reversed(added):
        parent.pop(symbol, None)
    tail = _SYMBOL.findall(edited, start)
    edited_ends, _ = parse_phrases(tail, root, node)
    return mark, _signature(edited, np.concatenate([head_places, _places(tail, edited_ends, start)]))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """The estimated share of common phrases, 0 to 1."""
    if not len(left) and not len(right):
        return 1.0
    smallest = np.union1d(left, right)[:SIGNATURE_SIZE]
    common = np.intersect1d(left, right, assume_unique=True)
    return float(np.isin(smallest, common, assume_unique=True).mean())


def _text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def with_following_text(docs: DataFrame, order: str, text: str) -> tuple[DataFrame, list[str]]:
    """Rows laid out so that each one's follower, by descending ``order``, comes next.

    Returns the rows with ``part``, ``visitor`` and the two columns, dealt out by ranges
    of ``order`` and sorted; the last row of each part is followed by a visitor, a copy
    of the next part's first row (of the very first row after the very last). Ranges are
    cut at percentiles, so no part grows with the gaps between ids; what the driver
    holds is one bound and one id for each part. A null ``order`` comes last.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(key.alias("place"), F.col(order).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    count = shuffle_partitions(docs)
    shares = [i / count for i in range(1, count)] or [0.5]
    found = rows.agg(F.percentile_approx("place", shares, 10_000).alias("bounds")).first()["bounds"]
    bounds = np.unique(np.asarray(found or [], dtype=np.int64))

    @F.pandas_udf("int")
    def part(places: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, places.to_numpy()))

    heads = rows.groupBy(part("place").alias("part")).agg(F.max("place").alias("head")).orderBy("part").collect()
    before = [(row["head"], heads[i - 1]["part"]) for i, row in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(before, "place long, host int")
    own = F.struct(part("place").alias("part"), F.lit(False).alias("visitor"))
    guest = F.struct(F.col("host").alias("part"), F.lit(True).alias("visitor"))
    placed = rows.join(F.broadcast(guests), "place", "left").select(
        "place", "id", "text", F.inline(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, guest)))
    )
    dealt = placed.repartition(count, "part")
    return dealt.sortWithinPartitions("part", "visitor", F.desc("place"), "text"), ["part", "visitor", "id", "text"]


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_neighbours(docs: DataFrame, order: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it, and compare it with the next text.

    The next text follows by descending ``order`` (the first one follows the last). The
    edited copy has the last third of its characters replaced by the first ones of the
    next text, as many or all it has. Rows with equal ``order`` follow each other by text.
    """
    laid, columns = with_following_text(docs, order, text)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # part, id, text and fingerprint in waiting for the follower
        for batch in batches:
            out = []
            for part, visitor, key, own in zip(*(batch[c].tolist() for c in columns), strict=True):
                if held is not None and held[0] == part:
                    _, held_key, held_text = held
                    cut = len(held_text) - len(held_text) // 3
                    edited = held_text[:cut] + own[: len(held_text) - cut]
                    mark, edited_mark = fingerprint_with_edit(held_text, edited, cut)
                    out.append((held_key, held_text, edited, mark, edited_mark, own))
                held = None if visitor else (part, key, own)
            yield _report(out)

    return laid.select(*columns).mapInPandas(compare, RESULT)


def _report(rows: list[tuple]) -> pd.DataFrame:
    """One result row for each (id, text, edited text, their fingerprints, next text)."""
    out = []
    for i, (key, text, edited, mark, edited_mark, following) in enumerate(rows):
        # The next row here is usually the follower, whose fingerprint is known.
        known = i + 1 < len(rows) and rows[i + 1][1] is following
        next_mark = rows[i + 1][3] if known else fingerprint(following)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        out.append(
            (key, len(text), digest, _text(mark), _text(edited_mark), likeness(mark, edited_mark), likeness(mark, next_mark))
        )
    return pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")])
