"""Removal of passages that occur more than once in a corpus.

A window is ``width`` consecutive words of one document. A word goes when a
window covering it holds a word sequence that also starts earlier in the corpus:
in a document with a smaller id, or further up in the same document. What is
repeated is judged on the input, so the first occurrence of a passage stays.

Most windows of a corpus occur once. A count-min sketch finds out which do,
before any window is shuffled:

1. Each window has a core: of the runs of half its length inside it, the one with the
   smallest hash. Equal windows have equal cores, and neighbours mostly share one, so
   there are about six times fewer cores than windows. Each task enters its cores into a
   sketch of fixed size, with counters that stop at two, and the sketches of all tasks are
   merged, block by block. A core occurs at least as often as a window around it, and
   counters are never too low, so a window whose core was counted once is unique.
2. A second pass sends only windows with a count of two on to exact grouping. It
   drops none that repeats; colliding unique windows cost a little work only.

Neighbouring windows with the same core travel as one row, routed by that core.
Of windows that repeat inside one task only the first is sent, so a passage found
in a third of all documents arrives once from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.words import hash_words, mix, signed, texts, window_hashes, window_minima
from kiln.sources.tables import read_table

WIDTH = 20
# Counters in each of the sketch's two rows, as a power of two. One bit of each
# stays after merging: 2 ** 27 counters are 32 MB for both rows.
SKETCH_BITS = 27

_ROWS = 2
_BLOCK_BYTES = 1 << 18
_CHUNK = 4_000_000  # windows that a task holds before it passes them on
_CODEC = "zstd"


def _cells(windows: np.ndarray, row: int, bits: int) -> np.ndarray:
    spread = windows if row == 0 else mix(windows, 0xD6E8FEB86659FD93)
    return spread >> np.uint64(64 - bits)


def _set_bits(bitmap: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of sorted distinct cells in a bitmap of bytes."""
    if len(cells):
        at = (cells >> np.uint64(3)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        bitmap[at[first]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8), first)


def _has_bits(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 > 0


class _Sketch:
    """Counters that stop at two, as two bitmaps: counted at all, counted again."""

    def __init__(self, size: int):
        self.once, self.again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    def add_cells(self, cells: np.ndarray) -> None:
        cells = np.sort(cells)
        new = np.r_[True, cells[1:] != cells[:-1]]
        distinct = cells[new]
        _set_bits(self.again, np.unique(np.r_[cells[~new], distinct[_has_bits(self.once, distinct)]]))
        _set_bits(self.once, distinct)

    def merge(self, once: np.ndarray, again: np.ndarray) -> None:
        self.again |= again | (self.once & once)
        self.once |= once


def _cores(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The core of each window, and the cores at all places where some window has its own."""
    inner = window_hashes(hashes, (width + 1) // 2)
    choices = width - (width + 1) // 2 + 1
    core = window_minima(inner, choices)
    edge = np.zeros(choices - 1, np.uint64)
    # The largest core of the windows around a run is the run itself, or smaller.
    largest = ~window_minima(~np.r_[edge, core, edge], choices)
    return core, inner[largest == inner]


def _count_windows(width: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [_Sketch(1 << bits - 3) for _ in range(_ROWS)]
        held: list[np.ndarray] = []

        def enter() -> None:
            windows = np.concatenate(held)
            held.clear()
            for i, row in enumerate(rows):
                row.add_cells(_cells(windows, i, bits))

        for batch in batches:
            for text in texts(batch.column(0)):
                words = text.split() if text else []
                if len(words) >= width:
                    held.append(_cores(hash_words(words, len(words)), width)[1])
            if sum(map(len, held)) >= _CHUNK:
                enter()
        if held:
            enter()
        codec = pa.Codec(_CODEC, 1)
        pack = lambda part: codec.compress(part.tobytes(), asbytes=True)
        for i, row in enumerate(rows):
            for at in range(0, len(row.once), _BLOCK_BYTES):
                once = row.once[at : at + _BLOCK_BYTES]
                if once.any():
                    block = i * (len(row.once) // _BLOCK_BYTES + 1) + at // _BLOCK_BYTES
                    again = row.again[at : at + _BLOCK_BYTES]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i], pa.int32()), pa.array([at], pa.int64()), pa.array([block], pa.int64())]
                        + [pa.array([pack(x)], pa.binary()) for x in (once, again)],
                        ["row", "at", "block", "once", "again"],
                    )

    return run


def _merge_sketches(block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(_CODEC, 1)
        unpack = lambda part: np.frombuffer(codec.decompress(part, block_bytes), np.uint8)
        merged: dict[tuple[int, int], _Sketch] = {}
        for batch in batches:
            for part in batch.to_pylist():
                sketch = merged.setdefault((part["row"], part["at"]), _Sketch(block_bytes))
                sketch.merge(unpack(part["once"]), unpack(part["again"]))
        for (row, at), sketch in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int32()), pa.array([at], pa.int64()), pa.array([sketch.again.tobytes()], pa.binary())],
                ["row", "at", "again"],
            )

    return run


def _ranges(doc: np.ndarray, start: np.ndarray, extra: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one index of each run of windows that follow each other.

    The windows are sorted by document and start; ``extra`` ends a run where it changes.
    """
    if not len(doc):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    if extra is not None:
        new |= extra[1:] != extra[:-1]
    first = np.flatnonzero(np.r_[True, new])
    return first, np.r_[first[1:], len(doc)]


def _later(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key and place, and which rows in it come after their key's first place."""
    order = np.lexsort((start, doc, key))
    key, doc, start = key[order], doc[order], start[order]
    new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.empty(0, bool)
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(key) else np.empty(0, np.int64)
    return order, (doc != doc[first]) | (start != start[first])


_CANDIDATE = "route BIGINT, doc BIGINT, start BIGINT, length BIGINT, windows BINARY"


def _candidates(width: int, bits: int, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def out() -> pa.RecordBatch:
            key, doc, start, route = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order, later = _later(key, doc, start)
            columns: list[list] = [[], [], [], [], []]
            # First places are sent on with their windows; for later ones the range is known to go.
            for rows, sent in ((order[~later], True), (order[later], False)):
                place = rows[np.lexsort((start[rows], doc[rows]))]
                first, end = _ranges(doc[place], start[place], route[place] if sent else None)
                at = place[first]
                columns[0].append(signed(route)[at])
                columns[1].append(doc[at])
                columns[2].append(start[at])
                columns[3].append(end - first)
                keys = key[place]
                columns[4] += [keys[a:b].tobytes() for a, b in zip(first, end, strict=True)] if sent else [None] * len(at)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x), pa.int64()) for x in columns[:4]] + [pa.array(columns[4], pa.binary())],
                ["route", "doc", "start", "length", "windows"],
            )

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                words = text.split() if text else []
                if doc is None or len(words) < width:
                    continue
                hashes = hash_words(words, len(words))
                core = _cores(hashes, width)[0]
                at = np.flatnonzero(_has_bits(sketch.value[0], _cells(core, 0, bits)))
                at = at[_has_bits(sketch.value[1], _cells(core[at], 1, bits))]
                if len(at):
                    held.append((window_hashes(hashes, width)[at], np.full(len(at), doc, np.int64), at, core[at]))
            if sum(len(x[0]) for x in held) >= _CHUNK:
                yield out()
        if held:
            yield out()

    return run


def _resolve(width: int):
    """Exact grouping of the windows that share a route; gives the word ranges to remove."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(table: pa.Table) -> pa.RecordBatch:
            known = table.filter(pa.compute.is_null(table["windows"]))
            sent = table.filter(pa.compute.is_valid(table["windows"]))
            doc, start, length = (sent[c].to_numpy() for c in ("doc", "start", "length"))
            key = np.frombuffer(b"".join(sent["windows"].to_pylist()), np.uint64)
            within = np.arange(len(key)) - np.repeat(np.cumsum(length) - length, length)
            doc, start = np.repeat(doc, length), np.repeat(start, length) + within
            order, later = _later(key, doc, start)
            rows = order[later]
            rows = rows[np.lexsort((start[rows], doc[rows]))]
            first, end = _ranges(doc[rows], start[rows])
            starts = np.r_[start[rows[first]], known["start"].to_numpy()]
            lengths = np.r_[end - first, known["length"].to_numpy()]
            docs = np.r_[doc[rows[first]], known["doc"].to_numpy()]
            return pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int64)) for x in (docs, starts, starts + lengths + width - 1)],
                ["doc", "start", "stop"],
            )

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            # The rows come sorted by route; a chunk ends where the route changes.
            route = batch.column(0).to_numpy()
            if size >= _CHUNK and len(route):
                new = np.flatnonzero(route != held[-1].column(0)[-1].as_py())
                if len(new):
                    held.append(batch.slice(0, new[0]))
                    yield out(pa.Table.from_batches(held))
                    held, size, batch = [], 0, batch.slice(new[0])
            if batch.num_rows:
                held.append(batch)
                size += pa.compute.sum(batch.column(3)).as_py()
        if held:
            yield out(pa.Table.from_batches(held))

    return run


def repeated_ranges(documents: DataFrame, width: int = WIDTH, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Ranges of words (``doc``, ``start``, ``stop``) that repeat an earlier passage.

    ``documents`` has ``doc_id`` and ``text``. Ranges of one document may touch or
    overlap. Null texts, null ids and texts of fewer than ``width`` words give none.
    Rows that share an id count as copies of one document.
    """
    spark = documents.sparkSession
    block_bytes = min(_BLOCK_BYTES, 1 << sketch_bits - 3)
    parts = documents.select("text").mapInArrow(
        _count_windows(width, sketch_bits), "row INT, at BIGINT, block BIGINT, once BINARY, again BINARY"
    )
    merged = parts.repartition("block").mapInArrow(_merge_sketches(block_bytes), "row INT, at BIGINT, again BINARY")
    bitmaps = np.zeros((_ROWS, 1 << sketch_bits - 3), np.uint8)
    # The merged sketch has a fixed size, whatever the size of the corpus.
    for part in merged.collect():
        bitmaps[part["row"], part["at"] : part["at"] + block_bytes] = np.frombuffer(part["again"], np.uint8)
    sketch = spark.sparkContext.broadcast(bitmaps)
    return (
        documents.select("doc_id", "text")
        .mapInArrow(_candidates(width, sketch_bits, sketch), _CANDIDATE)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(_resolve(width), "doc BIGINT, start BIGINT, stop BIGINT")
    )


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    """The text without the words in the ranges; its number of words, and of those removed."""
    words = text.split()
    removed = np.zeros(len(words) + 1, np.int64)
    for r in ranges:
        if r["start"] < len(words):
            removed[r["start"]] += 1
            removed[min(r["stop"], len(words))] -= 1
    removed = np.cumsum(removed)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.r_[True, removed, True].astype(np.int8)))
    kept, at, done = [], 0, 0
    for first, end in edges.reshape(-1, 2):
        for word in words[done:first]:
            at = text.index(word, at) + len(word)
        begin = stop = text.index(words[first], at)
        for word in words[first:end]:
            stop = text.index(word, stop) + len(word)
        kept.append(text[begin:stop])
        at, done = stop, end
    return b"\n".join(kept), len(words), int(removed.sum())


def _cut_texts(position: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, gone = [], [], []
            for text, ranges in zip(texts(batch.column(position)), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                new, n, k = _cut(text, ranges) if text and ranges else (text, len(text.split()) if text else 0, 0)
                kept.append(new)
                counts.append(n)
                gone.append(k)
            columns = batch.columns[:-1]
            columns[position] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())],
                [*batch.schema.names[:-1], "n_words", "n_removed"],
            )

    return run


def without_repeats(documents: DataFrame, width: int = WIDTH, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """The documents with repeated passages cut out of ``text``.

    All columns stay, followed by ``n_words`` (of the whole text) and ``n_removed``;
    columns of those names are replaced. What stays on both sides of a cut is joined
    by a line break. Null and empty texts stay as they are.
    """
    documents = documents.drop("n_words", "n_removed")
    ranges = repeated_ranges(documents, width, sketch_bits)
    by_document = ranges.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("start", "stop")).alias("__ranges"))
    joined = documents.join(by_document, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(_cut_texts(documents.columns.index("text")), schema)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document of the ``documents`` table without repeated passages.

    Per document: ``n_words``, ``n_removed``, and the SHA-256 of the words that stay,
    joined by single spaces.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
