"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, units after them and names turn into typed placeholders,
all other words lose case and punctuation. Windows of 13 words that a document shares with
a benchmark item, by a hash join, are candidates. Each window is looked up by its words,
which finds plain copies, and by its template. A question with other parameters puts the
same value wherever the original has the same one, and different values elsewhere;
candidates whose slots contradict that are dropped. Windows that are mostly placeholders, as
in lists of quantities, say little by themselves: the windows of one copy must together
share enough words that are no placeholders.

Items of a few words, such as "Who won?", also occur inside other sentences. They are found
where they stand alone: from the beginning of a line or sentence to the end of one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.words import mix, signed, texts, window_hashes
from kiln.sources.tables import read_table

WINDOW = 13
# Items with fewer words than this must stand alone, and those with fewer than the second number on lines of their own.
ANYWHERE_WORDS = 6
SENTENCE_WORDS = 3
# So many words besides placeholders show a copy with other parameters. Items that have fewer
# must share all of them, and no fewer than the second number.
ENOUGH_WORDS = 7
LEAST_WORDS = 4

UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers mg g kg t lb lbs oz"
    " gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres s sec min h hr second seconds minute"
    " minutes hour hours day days week weeks month months year years percent % $ € £ dollar dollars euro euros cent cents degree degrees °c"
    " °f k w kw v hz mph kmh km/h".split()
)

_NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/-]*\d*(?:%|°c|[a-z]{1,3})?|\d", re.IGNORECASE)
_EDGES = ".,;:!?\"'()[]{}<>«»“”‘’„…|*#&_"
_ENDS = (".", "!", "?", ":", "…")
_NAME, _IS_NUMBER, _UNIT, _END = (np.uint64(x) for x in (1, 2, 4, 8))
_VALUE = np.uint64(15)
# Placeholders; the values of words are larger.
_NUMBER_SLOT, _UNIT_SLOT, _NAME_SLOT = (np.uint64(x) for x in (1, 2, 3))
_CELL_BITS = 22


class _Words(dict):
    """Each word's code: a hash of its plain form, with what it may be in the lowest bits; 0 for punctuation."""

    def __missing__(self, word: bytes) -> int:
        text = word.decode()
        letters = text.isalpha()  # most words, which need no search for numbers and punctuation
        core = text if letters else text.strip(_EDGES)
        code = 0
        if core:
            lower = core.lower()
            code = (xxhash.xxh3_64_intdigest(lower.encode()) | 15) ^ 15 or 16
            if not letters and _NUMBER.fullmatch(core):
                code |= 2
            elif lower in UNITS:
                code |= 4
            elif core[0].isupper() and not core[1:2].isupper():
                code |= 1
            if not letters and text.rstrip("\"')]”’»*#&").endswith(_ENDS):
                code |= 8
        if len(self) > 500_000:
            self.clear()
        self[word] = code
        return code


def template(text: bytes | None, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its template word, the same if a text began there, its value, and whether it may be a name."""
    split = text.split() if text else []
    codes = np.fromiter(map(words.__getitem__, split), np.uint64, len(split))
    codes = codes[codes > 0]
    number, capital = codes & _IS_NUMBER > 0, codes & _NAME > 0
    begins = np.r_[True, codes[:-1] & _END > 0][: len(codes)]
    unit = (codes & _UNIT > 0) & np.r_[False, number[:-1]][: len(codes)]
    values = codes & ~_VALUE
    first = np.where(number, _NUMBER_SLOT, values)
    return np.where(unit, _UNIT_SLOT, np.where(capital & ~begins, _NAME_SLOT, first)), first, values, capital


def stands_alone(text: bytes, width: int, words: _Words) -> np.ndarray:
    """Whether each window of ``width`` words begins where a line or sentence does, and ends where one ends."""
    codes = np.fromiter(map(words.__getitem__, text.split()), np.uint64)
    counts = [len(line.split()) for line in text.splitlines()]
    line = np.repeat(np.arange(len(counts)), counts)[codes > 0]
    # One place before each word and one after the last.
    edge = np.r_[True, line[1:] != line[:-1], True]
    if width >= SENTENCE_WORDS:
        edge[1:] |= codes[codes > 0] & _END > 0
    return edge[:-width] & edge[width:]


def template_hashes(plain: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """A hash of each window's template, which depends on nothing before the window."""
    rest = window_hashes(plain[1:], width - 1)
    return mix(first[: len(rest)] ^ mix(rest))


_WINDOWS = "id BIGINT, window BIGINT, at BIGINT, slots ARRAY<BIGINT>, words ARRAY<BIGINT>, needed INT"


def _windows(widths: list[int] | None, cells=None):
    """Windows by their words, and by their templates with the values of their slots.

    ``words`` has the places of a template's words that are no placeholders, and ``needed`` how
    many of them a copy must share; it is 0 for windows by their words. Windows too short to
    hold so many are only taken by their words. Without ``widths`` the texts are benchmark
    items: short ones are one window as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = _Words()
        for batch in batches:
            rows: list[list] = [[], [], [], [], [], []]
            for doc, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True):
                if doc is None or not text:
                    continue
                plain, first, values, capital = template(text, known_words)
                if not len(plain):
                    continue
                # Capitalised words that begin a sentence may be names too, so no copy needs them.
                needed = min(ENOUGH_WORDS, max(LEAST_WORDS, int(((plain > _NAME_SLOT) & ~capital).sum())))
                for width in widths if widths is not None else [min(WINDOW, len(plain))]:
                    if width > len(plain):
                        continue
                    lookups = [(False, ~window_hashes(values, width))]
                    if width > LEAST_WORDS:
                        lookups.append((True, template_hashes(plain, first, width)))
                    for by_template, found in lookups:
                        known = np.arange(len(found)) if cells is None else np.flatnonzero(cells.value[found >> np.uint64(64 - _CELL_BITS)])
                        if width < ANYWHERE_WORDS and len(known):
                            known = known[stands_alone(text, width, known_words)[known]]
                        for at in known:
                            window = np.r_[first[at], plain[at + 1 : at + width]]
                            is_slot = window <= _NAME_SLOT
                            if by_template and is_slot.all():
                                continue
                            rows[0].append(doc)
                            rows[1].append(int(signed(found[at : at + 1])[0]))
                            rows[2].append(int(at))
                            rows[3].append(signed(values[at : at + width][is_slot]) if by_template else [])
                            rows[4].append(at + np.flatnonzero(~is_slot) if by_template else [])
                            rows[5].append(needed if by_template else 0)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], ["id", "window", "at", "slots", "words", "needed"]
            )

    return run


def _widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lengths of windows that benchmark items need: 13, and those of shorter items."""
    words = _Words()
    for batch in batches:
        lengths = {min(WINDOW, len(template(text, words)[0])) for text in texts(batch.column(0))}
        yield pa.RecordBatch.from_arrays([pa.array(sorted(lengths - {0}), pa.int32())], ["width"])


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per contaminated document: ``doc_id``, ``items`` (ids in order) and ``n_windows`` matched at most by one of them.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Null ids, null texts and texts without words match nothing.
    """
    spark = documents.sparkSession
    widths = sorted(r[0] for r in benchmark.select("text").mapInArrow(_widths, "width INT").distinct().collect())
    items = benchmark.select("item_id", "text").mapInArrow(_windows(None), _WINDOWS).distinct()
    items = items.select(F.col("id").alias("item_id"), "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), "words", "needed")
    # A filter of fixed size holds back windows that no item has; the join then decides.
    cells = np.zeros(1 << _CELL_BITS, bool)
    cells[[r[0] for r in items.select(F.shiftrightunsigned("window", 64 - _CELL_BITS)).distinct().collect()]] = True
    found = documents.select("doc_id", "text").mapInArrow(_windows(widths, spark.sparkContext.broadcast(cells)), _WINDOWS).drop("words", "needed")
    pairs = F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))
    # Windows of one copy of an item keep their distance from the item's own.
    copies = (
        found.join(items, "window")
        .groupBy(F.col("id").alias("doc_id"), "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.size(F.collect_set("at")).cast("long").alias("n_windows"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
            F.size(F.array_distinct(F.flatten(F.collect_set("words")))).alias("n_words"),
            F.min("needed").alias("needed"),
        )
    )
    distinct = lambda field: F.size(F.array_distinct(F.col(f"pairs.{field}")))
    consistent = (distinct("a") == F.size("pairs")) & (distinct("b") == F.size("pairs"))
    return copies.where((F.col("needed") == 0) | (consistent & (F.col("n_words") >= F.col("needed")))).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"), F.max("n_windows").alias("n_windows")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``documents`` that contain items of ``benchmark``."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
