"""Mixing of sources to target weights by Sainte-Laguë apportionment.

The words of each source are dealt into shards of bounded size, and each shard is cut
into blocks of equal numbers of words. Blocks are seats: the seats of the whole mix go
to the sources, and those of a source to its shards, by highest quotients. A shard with
more seats than blocks takes all its blocks as often as that goes; the seats left
choose blocks by a seed. The same input gives the same mix, however it is partitioned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.words import WORD_PATTERN, texts
from kiln.session import checkpoint_root, new_output_path
from kiln.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
BLOCK_WORDS = 50
SHARD_WORDS = 2_000_000
SHARD_DOCUMENTS = 50_000


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_REPEATS) -> np.ndarray:
    """Shares of the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a source can't take is shared again by weight among the others.
    """
    result, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - result[~open_].sum()
        result[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (result > most * sizes)
        if not over.any():
            break
        result[over] = most * sizes[over]
        open_ &= ~over
    return result


def apportion(weights: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Seats by highest quotients ``weight / (2 * seats + 1)``, at most ``limits`` each.

    Starts from the rounded shares, from which the result differs by few seats. Of equal
    quotients the first listed comes first.
    """
    seats = int(min(seats, limits[weights > 0].sum()))
    if seats <= 0:
        return np.zeros(len(weights), np.int64)
    given = np.minimum(np.floor(weights * (seats / weights.sum())), limits).astype(np.int64)
    given[weights <= 0] = 0
    quotients = [(-weights[i] / (2 * given[i] + 1), i) for i in np.flatnonzero((given < limits) & (weights > 0))]
    heapq.heapify(quotients)
    for _ in range(seats - int(given.sum())):
        _, i = heapq.heappop(quotients)
        given[i] += 1
        if given[i] < limits[i]:
            heapq.heappush(quotients, (-weights[i] / (2 * given[i] + 1), i))
    return given


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """The seats of a source for its shards."""
    shards = shards.sort_values("shard")
    words = shards["words"].to_numpy(np.float64)
    blocks = np.maximum(1, np.round(words / BLOCK_WORDS)).astype(np.int64) * (words > 0)
    quota = apportion(words, int(shards["seats"].iloc[0]), MAX_REPEATS * blocks)
    return pd.DataFrame({"place": shards["place"], "shard": shards["shard"], "blocks": blocks, "quota": quota})


def _take(rows: pd.DataFrame) -> pd.DataFrame:
    """The word ranges taken of each document of a shard, and how often."""
    rows = rows.sort_values(["at", "doc_id", "size", "text_hash"], ignore_index=True)
    size, blocks, quota = rows["size"].to_numpy(), int(rows["blocks"][0]), int(rows["quota"][0])
    ends = np.cumsum(size)
    spans: list[list[dict]] = [[] for _ in size]
    if blocks:
        edges = np.round(np.arange(blocks + 1) * (ends[-1] / blocks)).astype(np.int64)
        times = np.full(blocks, quota // blocks)
        chosen = np.random.default_rng([SEED, int(rows["place"][0]), int(rows["shard"][0])]).permutation(blocks)
        times[chosen[: quota % blocks]] += 1
        # Neighbouring blocks taken equally often count as one range.
        change = np.flatnonzero(np.r_[True, times[1:] != times[:-1]])
        edges, times = np.r_[edges[change], edges[-1]], times[change]
        first = np.searchsorted(edges, ends - size, "right") - 1
        last = np.searchsorted(edges, ends, "left")
        for i in np.flatnonzero(size):
            begin = int(ends[i] - size[i])
            for k in range(first[i], last[i]):
                if times[k]:
                    spans[i].append({"start": max(int(edges[k]) - begin, 0), "stop": int(min(edges[k + 1], ends[i])) - begin, "times": int(times[k])})
    return pd.DataFrame({"row": rows["row"], "doc_id": rows["doc_id"], "size": size, "place": rows["place"], "spans": spans})


def mixture(documents: DataFrame) -> DataFrame:
    """Which words of each document the mix takes.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Sources in the order of their
    code points, null last, weigh 5, 2, 1, 5, ... and share as many words as there are; no
    source, block or document is taken more than three times. Returns ``doc_id``, ``size``
    (words of the text, 0 if null), ``source_size``, ``target`` (of the source) and ``spans``:
    word ranges ``start`` to ``stop`` with the number of ``times`` they are taken. Rows that
    share an id are mixed as documents of their own.
    """
    return _mixture(documents, F.lit(0)).drop("row")


def _mixture(documents: DataFrame, row: Column) -> DataFrame:
    """``mixture`` with the ``row`` of each document."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    sized = documents.select(
        row.cast("long").alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    # One row for each source: their number doesn't follow that of the documents.
    rows = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    words = np.array([r[1] for r in rows], np.float64)
    goals = targets(words, np.resize(np.array(WEIGHTS, np.float64), len(rows)))
    blocks = np.ceil(words / BLOCK_WORDS).astype(np.int64)
    seats = apportion(goals, round(words.sum() / BLOCK_WORDS), MAX_REPEATS * blocks)
    sources = spark.createDataFrame(
        [
            (i, r[0], int(r[1]), float(goals[i]), int(seats[i]), int(max(-(-r[1] // SHARD_WORDS), -(-r[2] // SHARD_DOCUMENTS), 1)))
            for i, r in enumerate(rows)
        ],
        "place INT, of STRING, source_size BIGINT, target DOUBLE, seats BIGINT, shards BIGINT",
    )
    at = F.xxhash64(F.lit(SEED), "doc_id")
    dealt = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "doc_id", "text_hash", "size", "place", "seats", at.alias("at"), F.pmod(F.xxhash64(at), "shards").alias("shard")
    )
    quotas = (
        dealt.groupBy("place", "shard").agg(F.sum("size").alias("words"), F.first("seats").alias("seats"))
        .groupBy("place").applyInPandas(_shard_quotas, "place INT, shard BIGINT, blocks BIGINT, quota BIGINT")
    )
    taken = dealt.drop("seats").join(quotas, ["place", "shard"]).groupBy("place", "shard").applyInPandas(
        _take, "row BIGINT, doc_id BIGINT, size BIGINT, place INT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT, times: INT>>"
    )
    return taken.join(sources, "place").select("row", "doc_id", "size", "source_size", "target", "spans")


def _copies(position: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, copies, cut = [], [], []
            for i, (text, spans) in enumerate(zip(texts(batch.column(position)), batch.column(batch.num_columns - 1).to_pylist(), strict=True)):
                words = text.split()
                for copy in range(1, max(s["times"] for s in spans) + 1):
                    rows.append(i)
                    copies.append(copy)
                    whole = sum(s["stop"] - s["start"] for s in spans if s["times"] >= copy) == len(words)
                    cut.append(text if whole else b"\n".join(b" ".join(words[s["start"] : s["stop"]]) for s in spans if s["times"] >= copy))
            columns = [c.take(pa.array(rows, pa.int64())) for c in batch.columns[:-1]]
            columns[position] = pa.array(cut, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(copies, pa.int32())], [*batch.schema.names[:-1], "copy"])

    return run


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The texts of the mix: a row for each ``copy`` of a document, with the words it takes.

    All columns stay and ``copy`` (from 1) follows. A copy that lacks words has line breaks
    where they are missing and single spaces between the rest. Rows that share an id, or have
    none, are documents of their own.
    """
    spark, documents = documents.sparkSession, documents.drop("copy")
    # Written with their numbers, rows keep them however often they are read.
    path = new_output_path(spark, "numbered-documents")
    documents.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    taken = _mixture(numbered, F.col("__row")).where("size(spans) > 0").select(F.col("row").alias("__row"), "spans")
    joined = numbered.join(taken, "__row").drop("__row")
    schema = T.StructType([*documents.schema.fields, T.StructField("copy", T.IntegerType())])
    return joined.mapInArrow(_copies(documents.columns.index("text")), schema)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix takes."""
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + (s["stop"] - s["start"]) * s["times"])
    return mixture(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", words.alias("taken"))
