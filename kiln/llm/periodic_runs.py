"""Periodic runs of words: texts that repeat a few words over and over.

A run is a stretch of words in which words ``period`` apart are identical, as long as
four periods and six words at least, that no neighbouring word extends. Its period is the
smallest one it has.

Periods are searched by octave, ``low`` to ``2 * low - 1`` at once. An octave cuts the words
into overlapping tiles, one at every ``step`` words, with ``step`` so short that each run
covers the begin of two tiles or more:

1. Tiles are solved on their own. Hashes of windows tell at which distances the words at a
   tile's begin come again; where they do, the Z-function from that begin tells for all
   periods how far the words agree, and which periods are multiples of a smaller one.
2. The pieces of a run that the tiles find are shuffled by text and period, and overlapping
   pieces are joined to the whole run.

The work is in proportion to the number of words times the number of octaves, whatever
the texts hold. Only pieces are shuffled, and the texts that have any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.words import hash_words, mix, texts, window_hashes
from kiln.session import new_output_path

MIN_LENGTH = 6
MIN_PERIODS = 4
# Words that a task searches at once; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 20

_PIECE = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
_TILED = "doc_id BIGINT, n_words BIGINT, content BINARY, text STRING, pieces ARRAY<STRUCT<period: BIGINT, start: BIGINT, end: BIGINT>>"
_RUNS = "ARRAY<STRUCT<start: BIGINT, period: BIGINT, length: BIGINT>>"


def z_function(items: list[int]) -> np.ndarray:
    """For each position, how many items from there on equal those at the begin (0 at position 0)."""
    n = len(items)
    z, left, right = [0] * n, 0, 0
    for i in range(1, n):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < n and items[same] == items[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        z[i] = same
    return np.array(z, np.int64)


def _powers(z: np.ndarray, low: int) -> np.ndarray:
    """Whether the first ``q`` items are a shorter sequence several times over, for ``q`` below ``2 * low``."""
    found = np.zeros(2 * low, bool)
    for part in np.flatnonzero(z[1 : low] >= np.arange(1, low)) + 1:
        found[2 * part : z[part] + part + 1 : part] = True
    return found


def tile_pieces(words: np.ndarray, low: int) -> list[tuple[int, int, int]]:
    """Pieces (start, end, period) of stretches where ``words[i] == words[i + period]``, for one octave.

    Every run with a period from ``low`` to ``2 * low - 1`` is covered by pieces that overlap.
    """
    step = max(2, 3 * low // 2)
    windows = window_hashes(words, step)
    begins = np.arange(0, len(windows) - low, step)
    pieces = []
    # A row of distances for each tile, for as many tiles at once as fit in memory.
    for some in np.array_split(begins, 1 + len(begins) * low // WORDS_AT_ONCE):
        later = some[:, None] + np.arange(low, 2 * low)
        again = windows[np.minimum(later, len(windows) - 1)] == windows[some][:, None]
        for begin in some[(again & (later < len(windows))).any(axis=1)].tolist():
            z = z_function(words[begin : begin + 2 * (low + step)].tolist())[: 2 * low]
            periods = np.flatnonzero((z >= step) & ~_powers(z, low)[: len(z)])
            for period in periods[periods >= low].tolist():
                before = words[max(0, begin - step) : begin]
                differ = np.flatnonzero(before != words[begin + period - len(before) : begin + period])
                reach = len(before) - 1 - int(differ[-1]) if len(differ) else len(before)
                pieces.append((begin - reach, begin + min(int(z[period]), 2 * step), period))
    return pieces


def _pieces_of(hashed: list[np.ndarray]) -> list[list[dict[str, int]]]:
    """The pieces in each of several texts, searched as one sequence with a unique word after each text."""
    pieces: list[list[dict[str, int]]] = [[] for _ in hashed]
    order = sorted(range(len(hashed)), key=lambda i: -len(hashed[i]))
    ends = mix(np.arange(1, len(hashed) + 1, dtype=np.uint64))
    words = np.concatenate([part for k, i in enumerate(order) for part in (hashed[i], ends[k : k + 1])])
    lengths = np.array([len(hashed[i]) for i in order])
    starts = np.cumsum(lengths + 1) - lengths - 1
    low = 1
    while (long := int((lengths >= max(MIN_LENGTH, MIN_PERIODS * low)).sum())):
        for start, end, period in tile_pieces(words[: starts[long - 1] + lengths[long - 1] + 1], low):
            at = int(np.searchsorted(starts, start, "right")) - 1
            start, end = start - int(starts[at]), end - int(starts[at])
            if end + period <= lengths[at]:  # else it compares two texts
                pieces[order[at]].append({"period": period, "start": start, "end": end})
        low *= 2
    return pieces


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out() -> pa.RecordBatch:
        joined = [b" ".join(words) for words in split]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()), pa.array([len(words) for words in split], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(text) for text in joined], pa.binary()),
                pa.array(joined, pa.binary()).cast(pa.string()),
                pa.array(_pieces_of([hash_words(words, len(words)) for words in split]), pa.list_(_PIECE)),
            ],
            ["doc_id", "n_words", "content", "text", "pieces"],
        )

    for batch in batches:
        ids, split, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
            ids.append(doc_id)
            split.append((text or b"").split())
            size += len(split[-1])
            if size >= WORDS_AT_ONCE:
                yield out()
                ids, split, size = [], [], 0
        if ids:
            yield out()


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of any run after its first period."""
    for batch in batches:
        kept_texts = []
        for text, runs in zip(texts(batch.column(2)), batch.column(3).to_pylist(), strict=True):
            words = text.split(b" ")
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept_texts.append(b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()))
        text = pa.array(kept_texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text, batch.column(3)], ["doc_id", "n_words", "text", "runs"])


def _stitched(found: DataFrame) -> DataFrame:
    """``content`` and its ``runs`` by start, from the texts' ``content`` and ``pieces``.

    The pieces of one copy of a text tell all of its runs. They are shuffled once, still together.
    """
    pieces = found.groupBy("content").agg(F.first("pieces").alias("pieces")).select("content", F.inline("pieces"))
    ordered = Window.partitionBy("content", "period").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    whole = (
        pieces.withColumn("first", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("run", F.sum("first").over(ordered))
        .groupBy("content", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(MIN_LENGTH), MIN_PERIODS * F.col("period")))
    )
    return whole.groupBy("content").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def without_periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: ``n_words``, its ``runs`` and its ``text`` without their repetitions.

    ``documents`` has ``doc_id`` and ``text``; other columns are left out. ``runs`` lists
    ``start`` (the first word's number, from 0), ``period`` and ``length``, in this order. Of each run only the first period stays in ``text``, whose words are joined by one
    space. Null and empty texts have no words, no runs and an empty text. There is one row for
    each input row, repeated rows and null ids included.
    """
    spark = documents.sparkSession
    path = new_output_path(spark, "period-pieces")
    tiled = documents.select("doc_id", "text").mapInArrow(_tiled, _TILED)
    tiled.write.option("compression", "zstd").parquet(path)
    tiled = spark.read.schema(_TILED).parquet(path)
    found = F.size("pieces") > 0
    # Written first: Spark can split a text with very many copies only in a join of plain tables.
    path = new_output_path(spark, "periodic-runs")
    _stitched(tiled.where(found).select("content", "pieces")).write.parquet(path)
    runs = spark.read.schema(f"content BINARY, runs {_RUNS}").parquet(path)
    repeated = (
        tiled.where(found).join(runs, "content", "left")
        .select("doc_id", "n_words", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
        .mapInArrow(_collapsed, f"doc_id BIGINT, n_words BIGINT, text STRING, runs {_RUNS}")
    )
    return tiled.where(~found).select("doc_id", "n_words", "text", F.array().cast(_RUNS).alias("runs")).union(repeated)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run, and digests of all runs and of the text without repetitions.

    Of runs of the same length the first counts, then the one with the smaller period.
    Without any run ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS shortness, r.start, r.period, r.length)))")
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return without_periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
