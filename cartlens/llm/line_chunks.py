"""Removal of passages that repeat across documents.

A passage is found by two kinds of chunks of whole lines, both of which depend on the lines
alone, so that it has the same ones wherever it stands:

- From every line on, and up to every line, the shortest run of lines that reaches
  :data:`PASSAGE_WORDS` words; a long line is a run by itself. Any line of a passage with as
  many words lies in such a run inside the passage, so the passage goes whole.
- Shorter passages of several lines: a rolling hash over the hashes of two neighbouring lines
  ends a chunk where it is divisible by :data:`MEAN_LINES`. These have two lines or more and at
  least :data:`LEAST_WORDS` words.

Of a chunk that occurs again, in the same or another document, the first occurrence (least
id, then place) stays and the others go, after their text has been compared byte by byte.
An occurrence that overlaps the first one goes from the first one's end on. Only built-in
functions of Spark are used.

What is shuffled for all documents are hashes and line numbers; a chunk that is in a third
of all documents is one row for each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.key_filter import with_likely
from cartlens.llm.storage import stored

MEAN_LINES = 3
PASSAGE_WORDS = 50
#: Shorter passages need as many words, so that closing braces and blank lines are none.
LEAST_WORDS = 10


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value worked out once and not for every element of an inner loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _rolled(hashes: Column, i: Column) -> Column:
    """The cyclic-polynomial hash of line ``i`` and the one before it."""
    before = F.when(i > 0, F.get(hashes, i - 1)).otherwise(F.lit(0).cast("long"))
    turned = F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63))
    return turned.bitwiseXOR(F.get(hashes, i))


def _run(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _hashed_runs(hashes: Column, words: Column) -> Column:
    """The runs of two lines or more between the bounds that the rolling hash sets."""
    last = F.size(hashes) - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (F.pmod(_rolled(hashes, i), F.lit(MEAN_LINES)) == 0))

    def words_in(run: Column) -> Column:
        counts = F.slice(words, run["start"] + 1, run["end"] - run["start"] + 1)
        return F.aggregate(counts, F.lit(0), lambda total, count: total + count)

    def between(ends: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(ends, lambda end: end + 1))
        return F.filter(F.zip_with(starts, ends, _run), lambda run: (run["end"] > run["start"]) & (words_in(run) >= LEAST_WORDS))

    return _once(ends, between)


def _worded_runs(words: Column) -> Column:
    """The shortest runs with :data:`PASSAGE_WORDS` words from and up to every line.

    Each stretch of that many words which begins or ends with a line gives a run. Blank lines
    next to it are in a second run, as they may belong to the passage or not.
    """

    def runs(line_of: Column) -> Column:
        def around(k: Column) -> tuple[Column, Column, Column, Column]:
            before = F.coalesce(F.get(line_of, k - 1), F.lit(-1))
            after = F.coalesce(F.get(line_of, k + PASSAGE_WORDS), F.size(words))
            return before, F.get(line_of, k), F.get(line_of, k + PASSAGE_WORDS - 1), after

        def at_bound(k: Column) -> Column:
            before, start, end, after = around(k)
            return (before != start) | (after != end)

        def with_blanks(k: Column) -> Column:
            before, start, end, after = around(k)
            return F.array(
                _run(start, end),
                F.when(before < start - 1, _run(before + 1, end)),
                F.when(after > end + 1, _run(start, after - 1)),
            )

        stretches = F.filter(F.sequence(F.lit(0), F.size(line_of) - PASSAGE_WORDS), at_bound)
        found = F.filter(F.flatten(F.transform(stretches, with_blanks)), lambda run: run.isNotNull())
        return F.when(F.size(line_of) >= PASSAGE_WORDS, found).otherwise(F.slice(found, 1, 0))

    return _once(F.flatten(F.transform(words, lambda count, i: F.array_repeat(i, count))), runs)


def line_chunks(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Every chunk: ``id, row_hash, start, lines, chunk``; some may come twice.

    ``start`` counts lines from 0, and ``chunk`` is the hash of the chunk's line hashes.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    hashed = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text).alias("row_hash"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
        # More words than a passage needs make no difference.
        F.transform(lines, lambda line: F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(PASSAGE_WORDS))).alias("words"),
    ).where((F.size("hashes") > 1) | (F.get("words", F.lit(0)) >= PASSAGE_WORDS))
    hashed = stored(hashed, "line-hashes")

    def keyed(run: Column) -> Column:
        lines = run["end"] - run["start"] + 1
        chunk = F.xxhash64(F.slice(F.col("hashes"), run["start"] + 1, lines))
        return F.struct(run["start"].alias("start"), lines.alias("lines"), chunk.alias("chunk"))

    runs = F.concat(_hashed_runs(F.col("hashes"), F.col("words")), _worded_runs(F.col("words")))
    return hashed.select("id", "row_hash", F.explode(F.transform(runs, keyed)).alias("at")).select("id", "row_hash", "at.*")


def _same_row(left: DataFrame, right: DataFrame, id_column: str) -> Column:
    return (left["row_hash"] == right["row_hash"]) & left[id_column].eqNullSafe(right["id"])


def remove_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated chunks taken out of ``text``, and the number of ``removed_lines``.

    All rows and columns stay; a column named ``removed_lines`` is replaced. A document that
    is nothing but repeated chunks keeps an empty text; a null text stays null. Rows that
    repeat in full, id included, count as one document.
    """
    names = [name for name in docs.columns if name.lower() != "removed_lines"]
    # Columns are numbered meanwhile, so that none has a name used here.
    docs = docs.select(*(F.col(f"`{name}`").alias(f"column_{i}") for i, name in enumerate(names)))
    id_column, text = (f"column_{names.index(name)}" for name in (id_column, text))
    chunks = stored(line_chunks(docs, id_column, text).distinct(), "line-chunks")
    place = F.struct("id", "row_hash", "start")
    repeated = chunks.groupBy("chunk").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = stored(chunks.join(repeated.select("chunk", "first"), "chunk"), "repeated-chunks")
    keyed = docs.withColumn("row_hash", F.xxhash64(id_column, text))

    # Chunks that share a hash are equal only if a single text stands behind it.
    texts = with_likely(keyed, [id_column, "row_hash"], found.select("id", "row_hash")).where("likely")
    texts = texts.select(id_column, "row_hash", F.col(text).alias("whole"))
    held = found.groupBy("id", "row_hash").agg(F.collect_list(F.struct("chunk", "start", "lines")).alias("parts"))

    def passages(lines: Column) -> Column:
        def passage(part: Column) -> Column:
            return F.array_join(F.slice(lines, part["start"] + 1, part["lines"]), "\n")

        return F.transform("parts", lambda part: F.struct(part["chunk"].alias("chunk"), passage(part).alias("passage")))

    unlike = (
        texts.join(held, _same_row(texts, held, id_column))
        .select(F.explode(_once(F.split("whole", "\n"), passages)).alias("part"))
        .groupBy("part.chunk", "part.passage")
        .agg(F.count(F.lit(1)))
        .groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("texts"))
        .where("texts > 1")
    )
    in_first_row = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("row_hash") == F.col("first.row_hash"))
    begin = F.when(in_first_row, F.greatest("start", F.col("first.start") + F.col("lines"))).otherwise(F.col("start"))
    gone = (
        found.where(place != F.col("first"))
        .join(F.broadcast(unlike), "chunk", "left_anti")  # hardly ever a row: hashes of 64 bits
        .groupBy("id", "row_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence(begin, F.col("start") + F.col("lines") - 1)))).alias("gone"))
    )
    gone = stored(gone, "removed-lines")

    def without_gone(lines: Column) -> Column:
        stays = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(stays, lambda i: F.get(lines, i)), "\n")

    # Most documents lose nothing: they are returned from where they are read.
    split = with_likely(keyed, [id_column, "row_hash"], gone.select("id", "row_hash"))
    touched = split.where("likely")
    joined = touched.join(gone, _same_row(touched, gone, id_column), "left")
    shortened = F.when(F.col("gone").isNull(), F.col(text)).otherwise(_once(F.split(text, "\n"), without_gone))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long")
    changed = joined.withColumns({"removed_lines": removed, text: shortened}).select(*docs.columns, "removed_lines")
    whole = split.where("not likely").select(*docs.columns, F.lit(0).cast("long").alias("removed_lines"))
    return whole.unionByName(changed).toDF(*names, "removed_lines")
