"""Near-duplicate documents: a Jaccard join on word n-grams with Bayesian pruning.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
0.8 or more. Words are what white space separates, in lower case; a text of one to four
words is one shingle, and a text without words links with none.

1. Each text gets a signature of MinHash values. Texts with equal shingle sets are one
   candidate from here on, however many copies there are.
2. Candidates that agree in all values of a band meet. Their signatures are compared a
   few values at a time, and a pair is dropped as soon as the posterior probability that
   it reaches the similarity falls below a tolerance.
3. Pairs that are left form clusters. Within each cluster the shingle sets themselves are
   compared, so that every link in the result is exact.

Bands and clusters of any size are split into blocks, and every two blocks are compared by
a task of their own: no task holds a large group, and pairs are counted where they are
found and never written out. A pair of similarity 0.8 shares a band with a probability of
0.9999, and a higher one above that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.spans import code_points, mixed, span_hashes
from cartlens.llm.key_filter import with_likely
from cartlens.llm.storage import shuffle_partitions, stored
from cartlens.llm.worker_memory import returns_memory

WORDS = 5
BANDS, BAND_VALUES = 24, 5
#: Values that are compared before each decision on a pair.
_STEP = 20
_BLOCK = 2000
_PAIRS_AT_ONCE = 100_000
#: Rows of a group whose links are judged at a time.
_TILE = 256
_ODD = np.random.default_rng(5).integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _spaces() -> np.ndarray:
    return np.fromiter((chr(c).isspace() for c in range(0x3001)), dtype=bool, count=0x3001)


def shingles(text: str) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    codes = code_points(text.lower())
    gap = np.ones(len(codes) + 2, dtype=bool)
    gap[1:-1] = (codes <= 0x3000) & _spaces()[np.minimum(codes, 0x3000)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    words = span_hashes(codes, edges[::2], edges[1::2])
    size = min(WORDS, len(words))
    sums = sum(words[i : len(words) - size + 1 + i] * _ODD[i] for i in range(size))
    return np.unique(mixed(sums))


def signature(grams: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of shingles."""
    least = np.full(len(_ODD), 0xFFFFFFFF, dtype=np.uint64)
    for start in range(0, len(grams), 4096):
        part = grams[start : start + 4096, None] * _ODD
        np.minimum(least, part.min(axis=0) >> np.uint64(32), out=least)
    return least.astype("<u4")


def _sketches(texts: pd.Series) -> pd.DataFrame:
    """For every text a digest of its shingle set, a key for each band, and its signature."""
    rows = []
    for text in texts:
        grams = shingles(text or "")
        if len(grams):
            values = signature(grams)
            parts = values.reshape(BANDS, BAND_VALUES).astype(np.uint64) * _ODD[:BAND_VALUES]
            bands = mixed(parts.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            rows.append((hashlib.blake2b(grams.tobytes(), digest_size=16).digest(), bands, values.tobytes()))
        else:
            rows.append((None, None, None))
    return pd.DataFrame(rows, columns=["digest", "bands", "signature"], dtype=object)


@cache
def least_matches(similarity: float, tolerance: float) -> tuple[int, ...]:
    """For each number of compared values, the matches a pair needs to stay.

    With all similarities equally likely beforehand, the probability that one of at least
    ``similarity`` gives ``m`` matches in ``n`` values or fewer is a binomial tail.
    """
    needed = []
    for n in range(_STEP, len(_ODD) + 1, _STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def _pairs(starts: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within each group, a bounded number at a time.

    ``starts`` has each group's first row and the end. In a group of two blocks only pairs
    of different ``sides`` count.
    """
    held, total = [], 0
    for first, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        for row in range(first, end - 1):
            held.append((row, end))
            total += end - row - 1
            if total >= _PAIRS_AT_ONCE:
                yield _expanded(held, sides)
                held, total = [], 0
    if held:
        yield _expanded(held, sides)


def _expanded(held: list[tuple[int, int]], sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, ends = np.array(held).T
    counts = ends - rows - 1
    left = np.repeat(rows, counts)
    right = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + left + 1
    apart = (sides[left] < 0) | (sides[left] != sides[right])
    return left[apart], right[apart]


def _likely(left: np.ndarray, right: np.ndarray, values: np.ndarray, needed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that stay when signatures are compared step by step."""
    matches = np.zeros(len(left), dtype=np.int16)
    for step, least in enumerate(needed):
        part = values[:, step * _STEP : (step + 1) * _STEP]
        matches += (part[left] == part[right]).sum(axis=1, dtype=np.int16)
        stay = matches >= least
        left, right, matches = left[stay], right[stay], matches[stay]
    return left, right


def _joined(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first row of every row's component, when more links are added to those of ``root``."""
    rows = np.flatnonzero(root != np.arange(len(root)))
    left, right = np.concatenate([rows, left]), np.concatenate([root[rows], right])
    root = np.arange(len(root))
    while True:
        least = np.minimum(root[left], root[right])
        lower = root.copy()
        np.minimum.at(lower, left, least)
        np.minimum.at(lower, right, least)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches of whole groups of sorted rows, with each group's first row and the end."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        last = int(starts[-1]) if len(starts) else 0
        held = batch.iloc[last:].reset_index(drop=True)
        if last:
            yield batch.iloc[:last], starts
    if held is not None and len(held):
        yield held, np.array([0, len(held)])


def _in_blocks(members: DataFrame, key: str) -> DataFrame:
    """Deal the members of every ``key`` (``members`` has its size ``n``) to pairs of blocks.

    A member meets each block of its key once. ``side`` tells the two blocks of a pair apart
    and is -1 where a block meets itself.
    """
    blocks = F.ceil(F.col("n") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    met = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (
        met.withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") < F.col("other")).cast("int")))
        .drop("own", "other", "n")
        .repartition(shuffle_partitions(members), key, "low", "high")
        .sortWithinPartitions(key, "low", "high", "side", "set_id")
    )


def _candidate_links(sets: DataFrame, similarity: float, tolerance: float) -> DataFrame:
    """Links ``a, b`` that connect all sets whose signatures may reach the similarity."""
    keys = stored(sets.select("set_id", F.explode("bands").alias("band")), "bands")
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = _in_blocks(keys.join(shared, "band").join(sets.select("set_id", "signature"), "set_id"), "band")
    needed = least_matches(similarity, tolerance)

    @returns_memory
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _whole_groups(batches, ["band", "low", "high"]):
            values = np.frombuffer(b"".join(rows["signature"]), dtype="<u4").reshape(len(rows), -1)
            root = np.arange(len(rows))
            for a, b in _pairs(starts, rows["side"].to_numpy()):
                # Rows that links connect already need no further one.
                apart = root[a] != root[b]
                root = _joined(root, *_likely(a[apart], b[apart], values, needed))
            ids, moved = rows["set_id"].to_numpy(), root != np.arange(len(rows))
            yield pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return members.select("band", "low", "high", "side", "set_id", "signature").mapInPandas(compare, "a long, b long")


def _shared_counts(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """The number of common members of every set in ``left`` with every one in ``right``."""
    owner = np.repeat(np.arange(len(sets)), [len(each) for each in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    keep = common[member]
    owner, member = owner[keep], place[member[keep]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    out = np.zeros((len(sets[left]), len(sets[right])), dtype=np.float32)
    for start in range(0, int(common.sum()), 1024):
        first, end = np.searchsorted(member, [start, start + 1024])
        width = int(member[end - 1]) - start + 1
        there = np.zeros((len(sets), width), dtype=np.float32)
        there[owner[first:end], member[first:end] - start] = 1
        out += there[left] @ there[right].T
    return out


def _group_links(sets: list[np.ndarray], copies: np.ndarray, sides: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For every set of a group the documents it is linked with, and the first row of its component.

    The rows of one block come before those of the other.
    """
    sizes = np.array([len(each) for each in sets])
    links, root = np.zeros(len(sets), dtype=np.int64), np.arange(len(sets))
    one_block = sides[0] < 0
    middle = int(np.searchsorted(sides, 1))
    left, right = (slice(0, len(sets)),) * 2 if one_block else (slice(0, middle), slice(middle, len(sets)))
    shared = _shared_counts(sets, left, right)
    for start in range(0, len(shared), _TILE):
        common = shared[start : start + _TILE]
        at = slice(start, start + len(common))
        linked = common >= similarity * (sizes[at, None] + sizes[right] - common) - 1e-6
        if one_block:
            linked[np.arange(len(common)), np.arange(at.start, at.stop)] = False
        else:
            links[right] += copies[at] @ linked
        links[at] += linked @ copies[right]
        a, b = np.nonzero(linked & (root[at, None] != root[right]))
        root = _joined(root, a + start, b + right.start)
    return links, root


def _exact_links(clusters: DataFrame, similarity: float) -> DataFrame:
    """For every member of a cluster, ``links``: the documents it is linked with.

    ``root`` is the first member of its component in the group at hand.
    """

    @returns_memory
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, starts in _whole_groups(batches, ["cluster", "low", "high"]):
            ids, copies, sides = (rows[c].to_numpy() for c in ("set_id", "copies", "side"))
            links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
            for first, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                at = slice(first, end)
                grams = [shingles(text) for text in rows["text"].iloc[at]]
                links[at], roots = _group_links(grams, copies[at], sides[at], similarity)
                root[at] = first + roots
            yield pd.DataFrame({"set_id": ids, "root": ids[root], "links": links})

    members = _in_blocks(clusters, "cluster")
    columns = ("cluster", "low", "high", "side", "set_id", "copies", "text")
    return members.select(*columns).mapInPandas(verify, "set_id long, root long, links long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.8, tolerance: float = 1e-4
) -> DataFrame:
    """The near-duplicate class of every document.

    Returns ``doc_id``, ``class_id`` (the least id among all documents that links connect
    with it, itself included) and ``n_links`` (the documents it is linked with, copies of its
    own text included). A document without links is alone in its class. ``id_column`` holds
    whole numbers; documents with a null id or without words are alone as well. The work for
    a group of ``n`` different texts that are all alike grows with its pairs, as each link
    counts; it is spread over tasks.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("digest binary, bands array<long>, signature binary")
    @returns_memory
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(_sketches, batches)

    sketches = stored(source.withColumn("sketch", sketch("text")).select("doc_id", "sketch.*"), "sketches")
    sets = stored(
        sketches.dropna(subset=["doc_id", "digest"])
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("set_id"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("bands").alias("bands"),
            F.any_value("signature").alias("signature"),
        ),
        "shingle-sets",
    )
    roots = connected_components(_candidate_links(sets, similarity, tolerance))
    members = roots.select(F.col("id").alias("set_id"), F.col("root").alias("cluster")).unionByName(
        roots.select(F.col("root").alias("set_id"), F.col("root").alias("cluster")).distinct()
    )
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    clustered = stored(members.join(sizes, "cluster").join(sets.select("set_id", "copies"), "set_id"), "clustered")
    texts = source.withColumnRenamed("doc_id", "set_id").dropna()
    texts = with_likely(texts, ["set_id"], clustered.select("set_id")).where("likely").drop("likely")
    found = stored(_exact_links(clustered.join(texts, "set_id").dropDuplicates(["set_id"]), similarity), "exact-links")
    classes = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    report = (
        sets.select("digest", "set_id", "copies")
        .join(links, "set_id", "left")
        .join(classes.withColumnRenamed("id", "set_id"), "set_id", "left")
        .select(
            "digest",
            F.coalesce("root", "set_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    known = F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")
    return (
        sketches.select("doc_id", known)
        .join(report, "digest", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
