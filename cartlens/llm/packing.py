"""Tokenizing documents and packing them into training sequences of a fixed length.

Packing is bounded-space online best-fit. A fixed number of sequences is open at a
time, found through a bitset with one bit for each amount of free space: a piece goes
to the open sequence that it fills best, which is the lowest set bit at or above the
piece's length. When none has room and all are in use, the fullest one closes and a
new one opens. Pieces arrive longest first, so short ones fill what long ones leave.

Pieces are dealt to groups by a hash, each group packed by one task that holds only
its open sequences. The number of groups follows the number of pieces, so a task sees
about as many pieces at any size, and at most the open sequences of each group stay
partly filled.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from math import ceil
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from cartlens.llm.worker_memory import returns_memory

#: Separators that Python counts as white space and tokenizers do not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")
#: Bytes of words and their ids, about, that a worker remembers at a time; past it, the memory starts anew.
_REMEMBERED = 128 << 20
#: Bytes that a remembered word takes besides its letters.
_ENTRY = 200
#: Texts whose pieces leave a worker together.
_PART_TEXTS = 1024


class WordTokenizer:
    """Encodes texts with a tokenizer that lower-cases and never joins text across white space.

    Its normaliser must be Unicode composition (NFC), white space to a space, and lower
    case; it must take a run of letters as one word, apart from punctuation, and mark the
    last token of each word. Each distinct word is encoded once and remembered. Ids are
    little-endian unsigned 32-bit numbers in bytes.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        # Words are in normal form when they get here. Letters alone need no pattern to be split.
        self.plain, self.letters = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.known_size = 0

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that are in normal form already.

        Punctuation after a letter has tokens of its own, so such a word has the ids of the
        word before the marks and then those of the marks.
        """
        known = self.known
        marked = [(word, core) for word in words if (core := word.rstrip(punctuation)) is not word and core[-1:].isalpha()]
        fresh = words.difference([word for word, _ in marked])
        fresh.update([core for _, core in marked], [word[len(core) :] for word, core in marked])
        fresh = fresh.difference(known)
        letters = list(filter(str.isalpha, fresh))
        for first in range(0, len(letters), 2048):
            batch = letters[first : first + 2048]
            [encoded] = self.letters.encode_batch_fast([" ".join(batch)], add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            bounds = [0, *((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()]
            data = ids.tobytes()
            known.update(zip(batch, map(data.__getitem__, map(slice, bounds, bounds[1:])), strict=True))
        for word in fresh.difference(letters):
            known[word] = np.array(self.plain.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        for word, core in marked:
            known[word] = known[core] + known[word[len(core) :]]
        # A letter takes up to four bytes, and about as many in its ids.
        self.known_size += _ENTRY * (len(fresh) + len(marked)) + 8 * (sum(map(len, fresh)) + sum(len(word) for word, _ in marked))

    def forget(self) -> None:
        """Free the memory that remembered words take."""
        self.known.clear()
        self.known_size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, without special tokens."""
        out = []
        known = self.known
        for start in range(0, len(texts), 256):
            batch = texts[start : start + 256]
            # A capital sigma's lower case must not depend on its place in the word.
            split = [unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower().split() for text in batch]
            if self.known_size > _REMEMBERED:
                self.forget()
            self._learn(set().union(*split).difference(known))
            for text, words in zip(batch, split, strict=True):
                if _ODD_SPACE.search(text):
                    ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                    out.append(np.array(ids, dtype="<u4").tobytes())
                else:
                    out.append(b"".join(map(known.__getitem__, words)))
        return out


@cache
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return WordTokenizer(definition)


def cut_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids for every document.

    ``tokenizer`` is the path of a tokenizer definition (JSON). A document is its ids
    followed by ``end_id``; only a longer one is cut, its last piece may be shorter. Null
    counts as empty text. Returns ``doc_id, piece, start, length, ids``, the last as
    little-endian unsigned 32-bit numbers; other columns do not pass.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = int(end_id).to_bytes(4, "little")
    key = docs.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", key),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokenizer(definition)
        for batch in batches:
            # A part at a time, so that few texts and their ids are in memory besides the batch.
            for first in range(0, batch.num_rows, _PART_TEXTS):
                texts = batch.slice(first, _PART_TEXTS)
                rows = []
                for doc, ids in enumerate(encoder.encode(texts["text"].to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), capacity * 4)):
                        part = ids[start : start + capacity * 4]
                        rows.append((doc, piece, start // 4, len(part) // 4, part))
                owners, *columns = zip(*rows, strict=True)
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([texts["id"].take(pa.array(owners)), *map(pa.array, columns, types)], schema.names)
        # The worker may go on to other work.
        encoder.forget()

    source = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return source.mapInArrow(cut, schema)


class OpenSequences:
    """Sequences with room, found by their free space."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = 0
        self.open = 0
        self.made = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece and the piece's offset in it."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, sequence = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, open_sequences: int = 65_536, group_pieces: int = 200_000
) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and is read
    twice, so pass a stored table; its other columns pass unchanged, except that columns
    named like the two results are replaced. Equal input gives equal results, however
    often a task runs.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, ceil(pieces.count() / group_pieces))
    schema = T.StructType([*pieces.schema, *(T.StructField(n, T.LongType()) for n in ("sequence_id", "offset"))])

    @returns_memory
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packers: dict[int, OpenSequences] = {}
        for batch in batches:
            placed = []
            for group, length in zip(batch.pop("packing_group").tolist(), batch["length"].tolist(), strict=True):
                packer = packers.get(group)
                if packer is None:
                    packers = {group: (packer := OpenSequences(capacity, open_sequences))}
                sequence, offset = packer.place(length)
                placed.append((group << 32 | sequence, offset))
            batch[["sequence_id", "offset"]] = np.array(placed, dtype=np.int64).reshape(-1, 2)
            yield batch

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return (
        pieces.withColumn("packing_group", group)
        .repartition(groups, "packing_group")
        .sortWithinPartitions("packing_group", F.desc("length"), "doc_id", "piece")
        .mapInPandas(pack, schema)
    )
