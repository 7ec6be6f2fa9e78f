"""Near-duplicate documents by fast similarity sketching.

A document is the set of its shingles, runs of five words in lower case. Documents
whose sets have a Jaccard similarity of 0.75 or more are linked, and linked
documents form a group.

1. Each set gets a sketch of 128 coordinates. In every round each shingle falls into
   one hashed bin with a hashed value; a bin keeps the smallest value of the first
   round that reached it. Large sets fill all bins in one round. From round 128 on,
   round 128 + i puts all shingles into bin i, so that no bin stays empty.
2. Documents with the same set count as one from here on. The sketches are cut into 32
   bands of 4 coordinates. Two sets of similarity 0.75 share no band in about 5 of a
   million cases; less similar ones often share none.
3. Sets that share bands form families. Within a family all sets are compared exactly,
   on full sets, in blocks of bounded size: first each block with itself and a few sets
   from the whole family, which joins nearly all that belongs together; then what is
   still apart from the family's main part with every block. Pairs are never rows.
   Sets of similarity 0.75 share one of the rarest quarter of their shingles, plus one.
   Sets that are not connected that way need no comparison, however much else they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.graph import connected_components
from kiln.llm.words import hash_words, mix, signed, texts, window_hashes
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
BANDS = 32
BAND_SIZE = 4
# Shingles that a task compares at once, and sets of a family that every block gets.
BLOCK_SHINGLES = 500_000
HUBS = 32
# Bits that tell which texts are compared. Beyond some hundred million compared texts more are moved than need be.
FILTER_BITS = 1 << 27

_COORDINATES = BANDS * BAND_SIZE
_GOLDEN = 0x9E3779B97F4A7C15


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text; one for the whole of a shorter text."""
    words = text.lower().split() if text else []
    return np.unique(window_hashes(hash_words(words, len(words)), min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def sketch(items: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: two sets agree in a coordinate as often as they are similar."""
    least = np.full(_COORDINATES, np.iinfo(np.uint64).max)
    # Later rounds have larger values, so rounds can be entered several at once.
    at_once = -(-8 * _COORDINATES // len(items))
    for first in range(0, 2 * _COORDINATES, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * _COORDINATES), dtype=np.uint64)[:, None]
        hashes = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(_GOLDEN))
        bins = np.where(rounds < _COORDINATES, hashes % np.uint64(_COORDINATES), rounds % np.uint64(_COORDINATES))
        values = (rounds << np.uint64(56)) | (hashes >> np.uint64(8))
        np.minimum.at(least, bins.ravel().astype(np.int64), values.ravel())
        if least.max() < np.iinfo(np.uint64).max:
            break
    return least


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of a sketch, different for equal coordinates in other bands."""
    result = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, BAND_SIZE).T:
        result = mix(result * np.uint64(_GOLDEN) + column)
    return result


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, sets, banded = [], [], []
        for text in texts(batch.column(1)):
            items = shingles(text)
            counts.append(len(items))
            sets.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
            banded.append(signed(bands(sketch(items))) if len(items) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(banded, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "shingle_set", "bands"],
        )


def _root(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _lots(where: np.ndarray, sizes: np.ndarray, df: np.ndarray) -> np.ndarray:
    """A number for each set, the same for all sets that share rare shingles, directly or over others.

    ``where`` has the shingles of all sets, one set after the other, ``df`` how many sets have each shingle.
    """
    rarity = np.empty(len(df), np.int64)
    rarity[np.argsort(df, kind="stable")] = np.arange(len(df))
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((rarity[where], owners))
    rare = order[np.arange(len(where)) - np.repeat(np.cumsum(sizes) - sizes, sizes) <= np.repeat(sizes * (100 - PERCENT) // 100, sizes)]
    rare = rare[df[where[rare]] > 1]
    owners, items = owners[rare], where[rare]
    lot = np.arange(len(sizes))
    while True:
        least = np.full(len(df), len(sizes))
        np.minimum.at(least, items, lot[owners])
        lower = lot.copy()
        np.minimum.at(lower, owners, least[items])
        lower = lower[lower]
        if (lower == lot).all():
            return lot
        lot = lower


def link_sets(sets: list[np.ndarray], asks: np.ndarray, component: np.ndarray) -> np.ndarray:
    """Groups of sets after linking those similar enough, as an index of one member each.

    ``component`` has numbers of what is known to be linked. Sets that ask are compared
    with all others that may be similar; pairs of sets that don't ask are left to other calls.
    """
    sizes = np.array([len(s) for s in sets])
    where, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    lots = _lots(where, sizes, df)
    result = np.arange(len(sets))
    order = np.argsort(lots, kind="stable")
    for lot in np.split(order, np.flatnonzero(np.diff(lots[order])) + 1):
        if len(lot) > 1 and asks[lot].any():
            result[lot] = lot[_link_lot([sets[i] for i in lot], asks[lot], component[lot])]
    return result


def _link_lot(sets: list[np.ndarray], asks: np.ndarray, component: np.ndarray) -> np.ndarray:
    """The groups of some sets, each asking one compared with all others.

    A set is skipped once all sets not compared with everything yet are linked with each other.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(len(sets)), sizes)
    values, where, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = owners[np.argsort(where, kind="stable")]
    begins = np.cumsum(df) - df
    label = np.unique(component, return_inverse=True)[1]
    asks, unasked = asks.copy(), np.ones(len(sets), bool)
    while asks.any():
        open_labels = np.bincount(label[unasked])
        main = int(np.argmax(open_labels))
        if open_labels[main] == unasked.sum():
            break
        apart = np.flatnonzero(asks & (label != main))
        i = int(apart[0]) if len(apart) else int(np.flatnonzero(asks)[0])
        asks[i] = unasked[i] = False
        items = where[ends[i] - sizes[i] : ends[i]]
        items = items[df[items] > 1]
        lengths = df[items]
        at = np.repeat(begins[items] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[at], minlength=len(sets))
        linked = 100 * common >= PERCENT * (sizes[i] + sizes - common)
        linked[i] = True
        label[np.isin(label, label[linked])] = label[i]
    _, first, inverse = np.unique(label, return_index=True, return_inverse=True)
    return first[inverse]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each group; rows come sorted by group."""
    group, rows = None, []

    def out() -> pa.RecordBatch:
        doc, text, asks, component = zip(*rows, strict=True)
        of = link_sets([shingles(t) for t in text], np.array(asks), np.array(component))
        pairs = [(d, doc[i]) for d, i in zip(doc, of, strict=True) if d != doc[i]]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        names = [batch.column(i).to_pylist() for i in (0, 1, 3, 4)]
        for key, doc, asks, component, text in zip(*names, texts(batch.column(2)), strict=True):
            if key != group and rows:
                yield out()
                rows = []
            group = key
            rows.append((doc, text, asks, component))
    if rows:
        yield out()


def _compared(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Links found between ``members`` (task, doc, asks, component) of the same task.

    A bitmap of the hashed ids keeps most texts that aren't compared from being shuffled.
    """
    hashed = F.xxhash64("doc")
    word, bit = F.pmod(F.shiftright(hashed, 6), F.lit(FILTER_BITS // 64)).alias("word"), F.pmod(hashed, F.lit(64)).cast("int").alias("bit")
    # A row for each 64 bits at most, so that the broadcast has a bound.
    marks = members.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    compared = (
        documents.select(F.col("doc_id").alias("doc"), "text").select("doc", "text", word, bit)
        .join(F.broadcast(marks), "word").where(F.getbit("bits", F.col("bit")) == 1)
    )
    return (
        members.join(compared.select("doc", "text"), "doc")
        .select("task", "doc", "text", "asks", "component")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(_links, "a BIGINT, b BIGINT")
    )


def _links_of(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Links that connect all similar sets (``doc``, ``n_shingles``, ``bands``)."""
    banded = sets.select("doc", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("doc").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = connected_components(banded.join(lowest, "band").where("doc != low").select("doc", "low"))
    members = families.withColumnRenamed("node", "doc").join(sets.select("doc", "n_shingles"), "doc")
    sizes = members.groupBy("component").agg(F.count("*").alias("n_sets"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    members = members.join(sizes, "component").select(
        F.col("component").alias("family"), "doc", "n_blocks",
        F.pmod(F.xxhash64("doc"), "n_blocks").alias("block"),
        (F.pmod(F.xxhash64(F.lit("hub"), "doc"), "n_sets") < HUBS).alias("hub"),
    ).checkpoint()

    every_block = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    hubs = members.where("hub AND n_blocks > 1").withColumn("into", every_block).where("into != block")
    task = lambda *names: F.xxhash64("family", *names).alias("task")
    alone = (F.lit(True).alias("asks"), F.col("doc").alias("component"))
    links = _compared(
        members.select(task("block"), "doc", *alone).union(hubs.select(task("into"), "doc", *alone)), documents
    ).checkpoint()
    large = members.where("n_blocks > 1")
    if large.isEmpty():
        return links

    # Only families of several blocks can have similar sets that never met.
    joined = large.join(connected_components(links).withColumnRenamed("node", "doc"), "doc", "left")
    joined = joined.withColumn("component", F.coalesce("component", "doc"))
    parts = joined.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("family").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("n_parts"))
    joined = joined.join(main.where("n_parts > 1"), "family").withColumn("apart", F.expr("component != main.component")).checkpoint()
    asking = joined.where("apart").groupBy("family", "block").count().select("family", F.col("block").alias("from"))
    asked = joined.join(asking, "family").select(task("from", "block"), "doc", F.lit(False).alias("asks"), "component", "from", "block", "apart")
    asks = joined.where("apart").withColumn("into", every_block)
    return links.union(
        _compared(
            asked.where("NOT (apart AND from = block)").drop("from", "block", "apart")
            .union(asks.select(task("block", "into"), "doc", F.lit(True).alias("asks"), "component")),
            documents,
        )
    )


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    ``documents`` has ``doc_id`` and ``text``. ``kept`` marks the one document of each
    group that stays. Null texts and texts without words have no shingles, and null ids
    no place in an order: such documents are linked with nothing and stay. Rows with an id
    in common count as one document.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    sketches = documents.mapInArrow(_sketches, "doc_id BIGINT, n_shingles BIGINT, shingle_set BINARY, bands ARRAY<BIGINT>").checkpoint()
    sets = (
        sketches.where("doc_id IS NOT NULL AND shingle_set IS NOT NULL")
        .groupBy("shingle_set")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    groups = connected_components(_links_of(sets, documents)).withColumnRenamed("node", "doc")
    by_set = sets.join(groups, "doc", "left").select("shingle_set", F.coalesce("component", "doc").alias("component"))
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.drop("bands")
        .join(by_set, "shingle_set", "left")
        .select("doc_id", "n_shingles", group.alias("component_id"), F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
