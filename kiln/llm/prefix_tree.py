"""Prefix tree of conversations, some of which begin with turns of another one.

A branch of a conversation repeats its first turns and then goes on by itself. Stored are only
its own turns and where it branches off; how often which beginning occurs is asked of the whole
conversations, without writing them out.

Every turn stands for a map ``x -> mul * x + add`` on 64-bit numbers, taken from the digest of
its role and text. Maps of turns in a row compose to one map, the fingerprint of the row, and
can be undone, so that a whole conversation's fingerprints follow from two stored ones:

    head of the base  *  inverse(own turns that are left out)  *  own turns up to here

Conversations with the same fingerprint after ``depth`` turns share a node of the tree. That
they are equal is checked with what each keeps of its last turn, the rest of the digest, and of
the node above.

The node of a beginning is named by the smallest id of its conversations and its depth. The
nodes with the same id lie on one path, so sums over all that is below a node need no walk
through the tree: they are the sums of the paths of its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.words import signed
from kiln.session import new_output_path

# A long conversation is cut into parts of about so many turns, a long list of ids into lists of so many.
PART = 1000

_MASK = (1 << 64) - 1
_NODE = ["depth", "mul", "add"]
_MAP = T.StructType([T.StructField("mul", T.LongType()), T.StructField("add", T.LongType())])


def _unsigned(column: pa.Array) -> list[int]:
    return column.to_numpy(zero_copy_only=False).view(np.uint64).tolist()


def _preceding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number and the composed map of the rows before each row with the same first two columns.

    Rows come sorted. The next three columns hold a row's own number and map.
    """
    key, n, mul, add = None, 0, 1, 0
    for batch in batches:
        before = []
        keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        for this, count, m, a in zip(keys, batch.column(2).to_pylist(), *map(_unsigned, (batch.column(3), batch.column(4))), strict=True):
            if this != key:
                key, n, mul, add = this, 0, 1, 0
            before.append((n, mul, add))
            n, mul, add = n + count, mul * m & _MASK, (add * m + a) & _MASK
        columns = np.array(before, np.uint64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(signed(np.ascontiguousarray(c))) for c in columns)],
            [*batch.schema.names, "n_before", "mul_before", "add_before"],
        )


def _with_preceding(rows: DataFrame, keys: list[str], *order) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return (
        rows.repartition(*keys).sortWithinPartitions(*keys, *order)
        .mapInArrow(_preceding, f"{schema}, n_before BIGINT, mul_before BIGINT, add_before BIGINT")
    )


@F.pandas_udf(_MAP)
def composed(mul: pd.Series, add: pd.Series, next_mul: pd.Series, next_add: pd.Series) -> pd.DataFrame:
    """The map that does the first and then the next."""
    m, a, nm, na = (c.to_numpy().view(np.uint64) for c in (mul, add, next_mul, next_add))
    return pd.DataFrame({"mul": signed(m * nm), "add": signed(a * nm + na)})


@F.pandas_udf(_MAP)
def inverted(mul: pd.Series, add: pd.Series) -> pd.DataFrame:
    """The map that undoes another one; ``mul`` is odd."""
    m, a = (c.to_numpy().view(np.uint64) for c in (mul, add))
    inverse = m.copy()
    for _ in range(5):  # each turn doubles the number of right bits, from 3 on
        inverse *= np.uint64(2) - m * inverse
    return pd.DataFrame({"mul": signed(inverse), "add": signed(-a * inverse)})


def _split_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Four numbers in place of a 32-byte digest, the first one odd."""
    for batch in batches:
        parts = np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint64).reshape(-1, 4).copy()
        parts[:, 0] |= np.uint64(1)
        numbers = [pa.array(signed(np.ascontiguousarray(c))) for c in parts.T]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], batch.column(2), *numbers, *batch.columns[3:5]],
            ["conv_id", "part", "n", "mul", "add", "check1", "check2", "turn", "n_bytes"],
        )


def _turns(conversations: DataFrame) -> DataFrame:
    """Each turn's number in its conversation (from 0), its map, and the map of all turns before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        F.expr(f"coalesce(turn div {PART}, {-(1 << 62)})").alias("part"),
        F.lit(1).cast("bigint").alias("n"),
        F.col("turn").cast("bigint"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("digest"),
    ).mapInArrow(
        _split_digest,
        "conv_id BIGINT, part BIGINT, n BIGINT, mul BIGINT, add BIGINT, check1 BIGINT, check2 BIGINT, turn BIGINT, n_bytes BIGINT",
    )
    turns = _with_preceding(turns, ["conv_id", "part"], F.asc_nulls_first("turn"), "check1", "check2").drop("turn", "n")
    path = new_output_path(conversations.sparkSession, "turns")
    turns.write.parquet(path)
    turns = conversations.sparkSession.read.schema(turns.schema).parquet(path)

    # Maps are counted from the begin of a part; those of the parts before it come first.
    last = F.max_by(F.struct("mul_before", "add_before", "mul", "add"), "n_before")
    parts = turns.groupBy("conv_id", "part").agg(F.count("*").alias("n"), last.alias("last")).select(
        "conv_id", F.lit(0).alias("all"), "n", composed("last.mul_before", "last.add_before", "last.mul", "last.add").alias("map"), "part"
    )
    parts = _with_preceding(parts.select("conv_id", "all", "n", "map.*", "part"), ["conv_id", "all"], "part").select(
        "conv_id", "part", F.col("n_before").alias("n_part"), F.col("mul_before").alias("mul_part"), F.col("add_before").alias("add_part")
    )
    return turns.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("n_part") + F.col("n_before")).alias("number"), "mul", "add", "check1", "check2", "n_bytes",
        composed("mul_part", "add_part", "mul_before", "add_before").alias("before"),
    )


def _whole_conversations(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """A row for each conversation and depth, 0 included, with the fingerprints of this node and the one above."""
    spark = conversations.sparkSession
    path = new_output_path(spark, "turn-maps")
    turns = _turns(conversations)
    turns.write.parquet(path)
    turns = spark.read.schema(turns.schema).parquet(path)

    ids = turns.select("conv_id").distinct()
    branches = branches.where("base_id IS NOT NULL AND head > 0").select("conv_id", "base_id", "head")
    own = turns.join(branches.select("conv_id", "head"), "conv_id", "left").where("number >= coalesce(head, 0)")
    heads = turns.withColumnRenamed("conv_id", "base_id").join(branches, "base_id").where("number < head")
    row = ["check1", "check2", "n_bytes", "mul", "add"]
    heads = heads.select("conv_id", (F.col("number") + 1).alias("depth"), *row, F.col("before.mul").alias("mul_above"), F.col("before.add").alias("add_above"))

    # What takes the place of the own turns that are left out.
    above = F.struct("mul_above", "add_above", "mul", "add")
    ends = heads.groupBy("conv_id").agg(F.max("depth").alias("n_head"), F.max_by(above, "depth").alias("last"))
    skipped = own.where("number = head").select("conv_id", inverted("before.mul", "before.add").alias("undo"))
    joints = skipped.join(ends, "conv_id", "left").select(
        "conv_id", F.coalesce("n_head", F.lit(0)).alias("n_head"), "undo",
        composed(*(F.coalesce(f"last.{c}", F.lit(one)) for c, one in (("mul_above", 1), ("add_above", 0), ("mul", 1), ("add", 0)))).alias("new"),
    ).select("conv_id", "n_head", composed("new.mul", "new.add", "undo.mul", "undo.add").alias("joint"))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    own = own.join(joints, "conv_id", "left").select(
        "conv_id", F.expr("number + 1 - coalesce(head - n_head, 0)").alias("depth"), *row,
        composed(F.coalesce("joint.mul", one), F.coalesce("joint.add", none), "before.mul", "before.add").alias("above"),
    ).select("conv_id", "depth", *row, F.col("above.mul").alias("mul_above"), F.col("above.add").alias("add_above"))
    rows = heads.union(own).withColumn("node", composed("mul_above", "add_above", "mul", "add")).select(
        "conv_id", "depth", "node.*", "mul_above", "add_above", "check1", "check2", "n_bytes"
    )
    path = new_output_path(spark, "prefixes")
    rows.union(ids.select("conv_id", none, one, none, *[none] * 5)).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _nodes(prefixes: DataFrame) -> DataFrame:
    """The nodes of the tree. Two different beginnings with one fingerprint are an error."""
    same = ["mul_above", "add_above", "check1", "check2", "n_bytes"]
    groups = prefixes.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(c).alias(c) for c in same), *(F.max(c).alias(f"max_{c}") for c in same),
    )
    differ = F.expr(" OR ".join(f"{c} != max_{c}" for c in same))
    message = F.lit("two different beginnings of conversations have the same fingerprint")
    return groups.withColumn("n_convs", F.when(differ, F.raise_error(message)).otherwise(F.col("n_convs"))).drop(*(f"max_{c}" for c in same))


def prefix_tree(conversations: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The prefix tree of all conversations, and where each of them ends.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``,
    null first; those with the same ``turn`` follow each other by a digest. Repeated rows are turns
    of their own. A null role or text counts as empty; rows without a ``conv_id`` are left out.

    ``branches`` has one row at most for a ``conv_id``: the conversation begins with the first
    ``head`` turns of ``base_id`` (all if there are fewer, none if it doesn't exist) in place of its
    own first ``head`` turns. The others stand as they are. Other columns are ignored.

    The first result has a row for each node, the root without turns at ``depth`` 0 included:
    ``conv_id`` (the smallest of its conversations), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children from here on down) and ``saved_bytes`` (bytes
    of text from here on down that need not be stored or read again if each node is kept once).
    The second has ``conv_id``, ``end_depth`` and ``end_conv_id``, the name of the node where the
    conversation ends. Without any turns both are empty.
    """
    spark = conversations.sparkSession
    prefixes = _whole_conversations(conversations, branches)
    nodes = _nodes(prefixes)
    path = new_output_path(spark, "prefix-nodes")
    nodes.write.parquet(path)
    nodes = spark.read.schema(nodes.schema).parquet(path)

    above = [(F.col("depth") - 1).alias("depth"), F.col("mul_above").alias("mul"), F.col("add_above").alias("add")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("mul").alias("mul_above"), F.col("add").alias("add_above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        nodes.join(children, _NODE, "left")
        .join(parents, ["depth", "mul_above", "add_above"], "left")
        .select(
            *_NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            F.col("n_children").isNull().cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
            F.expr(f"depth div {PART}").alias("part"),
        )
    )
    path = new_output_path(spark, "prefix-tree")
    nodes.write.parquet(path)
    nodes = spark.read.schema(nodes.schema).parquet(path)

    # Sums along each path from a node down: within its part, then over the parts below.
    part_sums = nodes.groupBy("conv_id", "part").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    parts_below = part_sums.select("conv_id", "part", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("leaf", "saved")))
    down = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumns({f"{c}_down": F.sum(c).over(down) for c in ("leaf", "saved")}).join(parts_below, ["conv_id", "part"])

    # Conversations of a node other than the one that names it have their whole path below it.
    paths = part_sums.groupBy("conv_id").agg(F.sum("leaf").alias("leaf_path"), F.sum("saved").alias("saved_path"))
    sums = prefixes.join(paths, "conv_id").groupBy(*_NODE).agg(F.sum("leaf_path").alias("leaf_all"), F.sum("saved_path").alias("saved_all"))
    total = lambda c: F.expr(f"{c}_all - {c}_path + {c}_down + {c}_below")
    tree = nodes.join(sums, _NODE).join(paths, "conv_id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", total("leaf").alias("n_leaves"), total("saved").alias("saved_bytes")
    )
    last = prefixes.groupBy("conv_id").agg(F.max("depth").alias("end_depth"))
    at_end = prefixes.join(last, "conv_id").where("depth = end_depth").select(F.col("conv_id").alias("ending"), *_NODE)
    names = nodes.select(*_NODE, F.col("conv_id").alias("end_conv_id"))
    return tree, at_end.join(names, _NODE).select(F.col("ending").alias("conv_id"), F.col("depth").alias("end_depth"), "end_conv_id")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come as sorted lists, one after the other."""
    node, digest = None, None

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for *this, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if this != node:
                if node:
                    yield out()
                node, digest = this, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if node:
        yield out()


def tree_with_ends(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """The nodes of ``prefix_tree`` with ``ends_sha256``, a digest of the ids that end at the node.

    The ids are written in decimal, in ascending order, with commas between them.
    """
    tree, ends = prefix_tree(conversations, branches)
    lists = ends.groupBy("end_conv_id", "end_depth", F.floor(F.col("conv_id") / PART).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    digests = (
        lists.repartition("end_conv_id", "end_depth").sortWithinPartitions("end_conv_id", "end_depth", "part")
        .select("end_conv_id", "end_depth", "ids").mapInArrow(_digests, "conv_id BIGINT, depth BIGINT, ends_sha256 STRING")
    )
    return tree.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )
