"""From raw documents to a training mix, one stage after the other.

Each stage is a function of ``(spark, docs, tables_dir)``: ``docs`` is what the stage before
it kept, ``tables_dir`` holds the ``documents`` table and further tables. All stages but the
last return the columns of ``documents``; the last adds ``copy``. ``run`` writes what a stage
returns and reads it again for the next, so that no stage computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import decontamination, language, mixing, near_duplicates, passages
from kiln.session import scratch, stored
from kiln.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language of the labelled ones; null texts and texts without letters go.

    Without labels there is nothing to judge by, and all texts with letters stay.
    """
    model = language.fit_languages(docs.select("text", "lang"))
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.with_language(docs, model).where(F.col("score") >= language.ACCEPTED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, and one row of each id and text."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return _without_repeated_rows(docs).join(copies, "doc_id", "left_anti").select(docs.columns)


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of each ``doc_id`` and ``text``. Only rows that share an id are grouped by their texts."""
    shared_id = max(docs.columns, key=len) + "_"  # a name that no column has
    # Written first, so that Spark knows how few they are and need not move the texts.
    shared = stored(docs.groupBy(F.col("doc_id").alias(shared_id)).count().where("count > 1").select(shared_id), "shared-ids")
    same = F.col("doc_id").eqNullSafe(F.col(shared_id))
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")))
    # Of rows that differ elsewhere the first in the order of their JSON stays, since not every type has an order.
    one_each = docs.join(shared, same, "left_semi").groupBy("doc_id", "text").agg(F.min_by(others, F.to_json(others)).alias(shared_id))
    return docs.join(shared, same, "left_anti").unionByName(one_each.select("doc_id", "text", f"`{shared_id}`.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing else in them go."""
    cut = passages.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    found = decontamination.benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts that bring each source to its share of the mix, a row for each copy."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Of the tables written on the way only the result stays."""
    docs = read_table(spark, tables_dir, "documents")
    with scratch(spark) as made:
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        made.pop()
    return docs
