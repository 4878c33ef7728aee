"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is bound into one
vector by multiplying its letters' vectors, each rotated by the letter's place.
A document is the sum (bundle) of its trigrams' vectors; a language is the sum of
its labelled documents, each scaled to length one. A text gets the language whose
profile has the largest cosine with the text's bundle.

Letters are lower-cased, and every run of other characters counts as one gap, so
digits, punctuation and markup do not tell languages apart. Null texts and texts
without a letter get :data:`UNKNOWN` and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.worker_memory import returns_memory

UNKNOWN = "und"
_GAP = 32
#: Texts are bundled in groups of at most this many characters; a longer text is
#: taken in pieces, whose bundles add up.
_GROUP_CHARS = 1 << 18
#: Texts in a group, which each take a row of trigram counts.
_GROUP_TEXTS = 512
#: Texts whose vectors are in memory at once.
_PART_TEXTS = 1024
#: Trigram vectors that are in memory at once.
_GRAM_BLOCK = 4096


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned languages and their profile vectors, scaled to length one."""

    languages: tuple[str, ...]
    vectors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _letter_vectors(codes: np.ndarray, dims: int) -> np.ndarray:
    rows = [np.random.default_rng([2417, int(c)]).integers(0, 2, dims, dtype=np.int8) for c in codes]
    return np.stack(rows) * np.int8(2) - np.int8(1)


def _bundle_pieces(pieces: list[str], dims: int) -> np.ndarray:
    """One bundle per piece of text."""
    out = np.zeros((len(pieces), dims), dtype=np.float32)
    framed = [f" {piece} " for piece in pieces]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(pieces)), [len(x) for x in framed])
    letter = _letters()[codes]
    after_gap = np.ones(len(codes), dtype=bool)
    after_gap[1:] = ~letter[:-1] & (owner[1:] == owner[:-1])
    after_gap[0] = False
    keep = letter | ~after_gap
    symbols = np.where(letter, codes, _GAP)[keep].astype(np.int64)
    owner = owner[keep]
    whole = owner[2:] == owner[:-2]
    keys = ((symbols[:-2] << 42) | (symbols[1:-1] << 21) | symbols[2:])[whole]
    if not len(keys):
        return out
    owner = owner[2:][whole]
    gram, grams = pd.factorize(keys)
    alphabet, place = np.unique(
        np.stack([grams >> 42, (grams >> 21) & 0x1FFFFF, grams & 0x1FFFFF]), return_inverse=True
    )
    place = place.reshape(3, -1)
    last = _letter_vectors(alphabet, dims)
    middle, first = np.roll(last, 1, axis=1), np.roll(last, 2, axis=1)
    for start in range(0, len(grams), _GRAM_BLOCK):
        a, b, c = place[:, start : start + _GRAM_BLOCK]
        vectors = (first[a] * middle[b] * last[c]).astype(np.float32)
        here = (gram >= start) & (gram < start + _GRAM_BLOCK)
        counts = np.bincount(
            owner[here] * len(vectors) + gram[here] - start, minlength=len(pieces) * len(vectors)
        )
        out += counts.reshape(len(pieces), -1).astype(np.float32) @ vectors
    return out


def bundle_texts(texts: list[str], dims: int) -> np.ndarray:
    """The bundle of every text, one row each; all zero for a text without a letter."""
    out = np.zeros((len(texts), dims), dtype=np.float32)
    pieces: list[str] = []
    owners: list[int] = []
    chars = 0

    def flush() -> None:
        if pieces:
            np.add.at(out, owners, _bundle_pieces(pieces, dims))

    for i, text in enumerate(texts):
        text = text.lower()
        for start in range(0, len(text), _GROUP_CHARS):
            piece = text[start : start + _GROUP_CHARS]
            if chars + len(piece) > _GROUP_CHARS or len(pieces) == _GROUP_TEXTS:
                flush()
                pieces, owners, chars = [], [], 0
            pieces.append(piece)
            owners.append(i)
            chars += len(piece)
    flush()
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def learn_profiles(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    per_language: int = 2000,
    dims: int = 1024,
) -> LanguageProfiles:
    """Learn a profile of every language from labelled texts.

    About ``per_language`` documents of each language are used, chosen by a hash of
    their text; a language with fewer is used whole. Rows without a text or a
    language teach nothing. What reaches the driver are sums of vectors: one per
    language from each of 16 tasks.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sizes = rows.groupBy("language").count()
    share = (F.xxhash64("text") % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    # One row for each language goes to every task, so that no text is sent on before the sample is drawn.
    sample = rows.join(F.broadcast(sizes), "language").where(share * F.col("count") < per_language)

    @returns_memory
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            units = _unit(bundle_texts(batch["text"].tolist(), dims))
            for name, at in batch.groupby("language").indices.items():
                total[name] = total.get(name, 0) + units[at].sum(axis=0)
        yield pd.DataFrame({"language": list(total), "vector": [v.tolist() for v in total.values()]})

    parts = (
        sample.select("text", "language")
        .repartition(16)
        .mapInPandas(sums, "language string, vector array<double>")
        .collect()
    )
    names = tuple(sorted({part["language"] for part in parts}))
    vectors = np.zeros((len(names), dims), dtype=np.float32)
    for part in parts:
        vectors[names.index(part["language"])] += np.asarray(part["vector"], dtype=np.float32)
    return LanguageProfiles(names, _unit(vectors))


def identify_language(text: Column | str, profiles: LanguageProfiles) -> Column:
    """A struct of ``language`` and ``score`` (the cosine, at least 0) for every text."""
    dims = profiles.vectors.shape[1]

    def find(texts: list[str]) -> pd.DataFrame:
        bundles = bundle_texts(texts, dims)
        known = np.abs(bundles).sum(axis=1) > 0
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores = np.zeros(len(texts))
        if profiles.languages and known.any():
            cosine = _unit(bundles[known]) @ profiles.vectors.T
            names[known] = np.array(profiles.languages, dtype=object)[cosine.argmax(axis=1)]
            scores[known] = cosine.max(axis=1).clip(0, 1)
        return pd.DataFrame({"language": names, "score": scores})

    @F.pandas_udf("language string, score double")
    @returns_memory
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            listed = texts.fillna("").tolist()
            # A part at a time, as each text takes a vector of its own.
            parts = [find(listed[start : start + _PART_TEXTS]) for start in range(0, len(listed), _PART_TEXTS)]
            yield pd.concat(parts, ignore_index=True) if parts else find([])

    return identify(text)
