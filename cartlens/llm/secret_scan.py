"""Secrets in texts: fixed patterns, and a conditional random field for the others.

Three patterns find what can be told by its form alone. A linear-chain conditional random
field (CRF) finds more: it labels the tokens of a text as the beginning, inside or outside
of a secret, from the token's shape, the words around it and features of the whole text.
It is trained here, on the secrets that the patterns find in a sample, and thereby learns
what surrounds secrets and how they look.

A token can only be part of a secret if it has eight characters or more and a digit. All
others are fixed as outside, so the most likely labelling (Viterbi) of a text falls apart
into independent stretches around such tokens, and only these are decoded.

Null counts as empty text. Places are code points, the end excluded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.storage import stored
from cartlens.llm.worker_memory import returns_memory

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "model"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_NAMES = ("passw", "secret", "token", "api")

_POSSIBLE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
#: Characters around a possible secret whose tokens count as its neighbours.
_AROUND = 40
_CUES = re.compile(r"pass|secret|token|key|auth|credential|bearer|private|login|pwd", re.I)
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of what the fixed patterns find."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """The places of the tokens around possible secrets; close ones share a stretch."""
    areas: list[list[int]] = []
    for found in _POSSIBLE.finditer(text):
        start, end = max(found.start() - _AROUND, 0), found.end() + _AROUND
        if areas and start <= areas[-1][1]:
            areas[-1][1] = end
        else:
            areas.append([start, end])
    return [[m.span() for m in _TOKEN.finditer(text, start, end)] for start, end in areas]


def _shape(token: str) -> list[bool]:
    size = len(token)
    digits = sum(map(str.isdigit, token))
    upper = sum(map(str.isupper, token))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False))
    return [
        size < 8,
        8 <= size < 12,
        12 <= size < 20,
        20 <= size < 32,
        size >= 32,
        digits == size,
        0 < digits < size,
        digits * 4 >= size,
        upper * 4 >= size,
        0 < upper < size - digits,
        changes >= 3,
        changes * 4 >= size,
        len(set(token)) >= 10,
        "-" in token or "/" in token,
    ]


def features(text: str, tokens: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """The features of every token (0 or 1), and whether it may be part of a secret."""
    words = [text[a:b] for a, b in tokens]
    cue = [bool(_CUES.search(word)) for word in words]
    sets = len(text) < 100 * (text.count("=") + text.count(":"))
    code = len(text) < 100 * (text.count("{") + text.count(";"))
    rows = [
        [
            True,
            *_shape(word),
            any(cue[max(i - 4, 0) : i]),
            i > 0 and words[i - 1] in "=:",
            i > 0 and words[i - 1] in "\"'`",
            i + 1 < len(words) and words[i + 1] in "\"'`",
            i > 0 and words[i - 1] in "@.",
            cue[i],
            sets,
            code,
        ]
        for i, word in enumerate(words)
    ]
    possible = [_POSSIBLE.fullmatch(word) is not None for word in words]
    return np.array(rows, dtype=np.float64).reshape(len(words), -1), np.array(possible, dtype=bool)


@dataclass(frozen=True)
class ChainModel:
    """Weights of a linear-chain CRF: features by label, and label by next label."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, rows: np.ndarray, possible: np.ndarray) -> np.ndarray:
        """Each token's score for each label; minus infinity where a label cannot be."""
        scores = rows @ self.emission
        scores[~possible, BEGIN:] = -np.inf
        return scores

    def decode(self, rows: np.ndarray, possible: np.ndarray) -> list[int]:
        """The most likely labels (Viterbi)."""
        scores = self.scores(rows, possible)
        best, back = scores[0] + [0, 0, -np.inf], []
        for row in scores[1:]:
            paths = best[:, None] + self.transition
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        labels = [int(best.argmax())]
        for row in reversed(back):
            labels.append(int(row[labels[-1]]))
        return labels[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def fit_chain(
    rows: np.ndarray, possible: np.ndarray, labels: np.ndarray, rounds: int = 150, penalty: float = 1e-3
) -> ChainModel:
    """Maximum-likelihood weights from stretches of equal length.

    ``rows`` has the features by stretch, token and feature; shorter stretches are filled up
    with tokens without features, which are outside. The gradient is the difference of
    observed and expected counts, the latter by the forward-backward recursion.
    """
    count, length, width = rows.shape
    emission, transition = np.zeros((width, 3)), np.zeros((3, 3))
    forbidden = np.where(np.arange(3)[:, None] == OUTSIDE, np.array([0, 0, -1e9]), 0.0)
    blocked = np.where(possible[:, :, None] | (np.arange(3) == OUTSIDE), 0.0, -1e9)
    seen = np.eye(3)[labels]
    flat = rows.reshape(-1, width)
    seen_emission = flat.T @ seen.reshape(-1, 3) / count
    seen_transition = np.einsum("sta,stb->ab", seen[:, :-1], seen[:, 1:]) / count
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (emission, transition)]
    for step in range(1, rounds + 1):
        scores = (flat @ emission).reshape(count, length, 3) + blocked
        scores[:, 0, INSIDE] = -1e9
        moves = transition + forbidden
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + behind - total[:, None, None])
        after = (scores + behind)[:, 1:] - total[:, None, None]
        pair = np.array([[np.exp(ahead[:, :-1, a] + moves[a, b] + after[:, :, b]).sum() for b in range(3)] for a in range(3)])
        gradients = (
            seen_emission - flat.T @ single.reshape(-1, 3) / count - penalty * emission,
            seen_transition - pair / count - penalty * transition,
        )
        for weights, gradient, (mean, square) in zip((emission, transition), gradients, moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weights += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ChainModel(emission, np.where(forbidden < 0, -np.inf, transition))


def labelled_stretches(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, possibility and labels (from the fixed patterns) of a text's stretches."""
    spans = pattern_spans(text)
    for tokens in stretches(text):
        rows, possible = features(text, tokens)
        labels, within = [], None
        for (start, end), may_be in zip(tokens, possible, strict=True):
            span = next((s for s in spans if s[0] < end and start < s[1]), None) if may_be else None
            labels.append(OUTSIDE if span is None else INSIDE if span is within else BEGIN)
            within = span
        yield rows, possible, np.array(labels)


def _teaches(text: str) -> bool:
    """Whether a pattern finds a secret that has a token the model can label."""
    spans = pattern_spans(text)
    return bool(spans) and any(s < m.end() and m.start() < e for m in _POSSIBLE.finditer(text) for s, e, _ in spans)


def learn_model(docs: DataFrame, text: str = "text", sample_rows: int = 1_000, length: int = 24) -> ChainModel | None:
    """Train on stretches of texts with a possible secret, chosen by a hash of the text.

    Stretches are cut into parts of ``length`` tokens. Texts in which a pattern finds a secret
    are drawn apart from the others, up to half of ``sample_rows`` parts, so that a single
    secret anywhere in the table is learned from. What reaches the driver are hashes and the
    features of ``sample_rows`` parts. Without any such secret in the table there is no model,
    and only the patterns are used.
    """
    texts = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9]")).withColumn("draw", F.xxhash64("text"))

    @F.pandas_udf("boolean")
    @returns_memory
    def teaches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for each in batches:
            yield each.map(_teaches)

    draws = stored(texts.select("draw", teaches("text").alias("teaches")), "secret-draws").distinct()
    with_secret = [row["draw"] for row in draws.where("teaches").orderBy("draw").limit(sample_rows // 2).collect()]
    if not with_secret:
        return None
    others = [row["draw"] for row in draws.where("not teaches").orderBy("draw").limit(sample_rows).collect()]
    sample = texts.where(F.col("draw").isin(with_secret + others)).groupBy("draw").agg(F.first("text").alias("text"))

    @returns_memory
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for each, draw in zip(batch["text"], batch["draw"], strict=True):
                for rows, possible, labels in labelled_stretches(each):
                    for i in range(0, len(rows), length):
                        part = slice(i, i + length)
                        out.append((draw, np.packbits(rows[part].astype(bool), axis=1).tobytes(), possible[part].tobytes(), labels[part].astype("i1").tobytes()))
            yield pd.DataFrame(out, columns=["draw", "rows", "possible", "labels"])

    parts = stored(sample.mapInPandas(collect, "draw long, rows binary, possible binary, labels binary"), "secret-parts")
    begins = F.instr(F.hex("labels"), f"{BEGIN:02X}") > 0
    order = ("draw", "rows", "labels")
    found = parts.where(begins).orderBy(*order).limit(sample_rows // 2).collect()
    found += parts.where(~begins).orderBy(*order).limit(sample_rows - len(found)).collect()
    width = features("x", [(0, 1)])[0].shape[1]
    rows = np.zeros((len(found), length, width))
    possible = np.zeros((len(found), length), dtype=bool)
    labels = np.zeros((len(found), length), dtype=np.int64)
    for i, row in enumerate(found):
        n = len(row["labels"])
        bits = np.frombuffer(row["rows"], dtype=np.uint8).reshape(n, -1)
        rows[i, :n] = np.unpackbits(bits, axis=1)[:, :width]
        possible[i, :n] = np.frombuffer(row["possible"], dtype=bool)
        labels[i, :n] = np.frombuffer(row["labels"], dtype=np.int8)
    return fit_chain(rows, possible, labels)


def secret_spans(text: str, model: ChainModel | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all secrets, by start and kind.

    What the patterns find stays as it is; the model adds spans that touch none of it.
    """
    spans = pattern_spans(text)
    if model is None:
        return spans
    added = []
    for tokens in stretches(text):
        begun = None
        for (start, end), label in zip(tokens, model.decode(*features(text, tokens)), strict=True):
            if label == INSIDE and begun is not None:
                added[begun] = (added[begun][0], end, MODEL_KIND)
            elif label == BEGIN:
                begun = len(added)
                added.append((start, end, MODEL_KIND))
            else:
                begun = None
    added = [a for a in added if not any(s[0] < a[1] and a[0] < s[1] for s in spans)]
    order = {kind: i for i, kind in enumerate((*PATTERN_KINDS, MODEL_KIND))}
    return sorted(spans + added, key=lambda s: (s[0], order[s[2]]))


def find_secrets(text: Column | str, model: ChainModel | None) -> Column:
    """The secrets of every text: an array of ``start``, ``end`` and ``kind``."""

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "kind")
        return texts.map(lambda t: [dict(zip(names, span, strict=True)) for span in secret_spans(t or "", model)])

    return find(text)


def mask_secrets(text: Column | str, model: ChainModel | None, mask: str = "[secret]") -> Column:
    """Every text with its secrets replaced by ``mask``; overlapping ones count as one."""

    @F.pandas_udf("string")
    @returns_memory
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: t if t is None else _masked(t, secret_spans(t, model), mask))

    return masked(text)


def _masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])
