"""Text queries over documents, member names and book titles.

Every text is processed whole, with built-in string and regex expressions
evaluated inside the JVM; no row leaves for Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import strings
from kiln.operators import relational
from kiln.sources.tables import read_table


def word_search(spark: SparkSession, tables_dir: str, word: str = "the") -> DataFrame:
    """Per document: does ``word`` occur as a whole white-space-delimited token."""
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", strings.contains_word(F.col("text"), word).alias("found")
    )


WORD_SEARCH_SQL = r"""
SELECT doc_id,
       regexp_matches(text, '(^|[\t\n\x0B\f\r\x{85}\pZ])the($|[\t\n\x0B\f\r\x{85}\pZ])') AS found
FROM documents
"""


def substring_search(
    spark: SparkSession, tables_dir: str, needle: str = "b", ignore_case: bool = False
) -> DataFrame:
    """Per document: whether ``needle`` occurs and the 0-based position of its first occurrence."""
    pos = strings.find_position(F.col("text"), needle, ignore_case)
    return read_table(spark, tables_dir, "documents").select("doc_id", (pos >= 0).alias("found"), pos.alias("position"))


SUBSTRING_SEARCH_SQL = """
SELECT doc_id, strpos(text, 'b') > 0 AS found, CAST(strpos(text, 'b') - 1 AS INTEGER) AS position
FROM documents
"""


def substring_count(spark: SparkSession, tables_dir: str, needle: str = "a") -> DataFrame:
    """Per document: occurrences of ``needle``, overlaps counted."""
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", strings.count_overlapping(F.col("text"), needle).alias("occurrences")
    )


# For a one-character needle every occurrence is a separate character.
SUBSTRING_COUNT_SQL = """
SELECT doc_id, CAST(length(text) - length(replace(text, 'a', '')) AS INTEGER) AS occurrences
FROM documents
"""


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member full names stripped, upper, lower, title, capitalized, case-swapped
    and without white space; all but ``stripped`` computed from the stripped text."""
    members = read_table(spark, tables_dir, "members").select(
        "member_id", strings.strip(F.col("full_name")).alias("stripped")
    )
    s = F.col("stripped")
    return members.select(
        "member_id",
        "stripped",
        F.upper(s).alias("upper"),
        F.lower(s).alias("lower"),
        strings.title_case(s).alias("title"),
        strings.capitalize(s).alias("capitalized"),
        strings.swap_case(s).alias("swapped"),
        strings.remove_whitespace(s).alias("no_spaces"),
    )


def slice_text(
    spark: SparkSession, tables_dir: str, a: int = 0, b: int = 5, p: int = 0, c: str = "*"
) -> DataFrame:
    """Per book title: length, first character, a slice, the reverse and a copy
    with one position replaced."""
    t = F.col("title")
    return read_table(spark, tables_dir, "books").select(
        "book_id",
        F.length(t).cast("int").alias("length"),
        strings.char_at(t, 0).alias("first"),
        strings.slice_chars(t, a, b).alias("part"),
        F.reverse(t).alias("reversed"),
        strings.replace_at(t, p, c).alias("mutated"),
    )


SLICE_TEXT_SQL = """
SELECT book_id, CAST(length(title) AS INTEGER) AS length,
       CASE WHEN length(title) > 0 THEN substring(title, 1, 1) END AS first,
       substring(title, 1, 5) AS part,
       reverse(title) AS reversed,
       CASE WHEN length(title) > 0 THEN '*' || substring(title, 2) END AS mutated
FROM books
"""


def sort_by_last_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books numbered in order of the lower-cased last word of their title,
    ties by book_id, null titles last."""
    t = F.col("title")
    last_word = F.lower(F.coalesce(F.try_element_at(strings.tokens(t), F.lit(-1)), F.lit("")))
    order = [t.isNull().asc(), last_word.asc(), F.col("book_id").asc()]
    books = read_table(spark, tables_dir, "books").select("book_id", "title")
    return relational.sort_with_positions(books, order).select("position", "book_id", "title")


SORT_BY_LAST_WORD_SQL = r"""
SELECT ROW_NUMBER() OVER (
         ORDER BY title IS NULL,
                  lower(coalesce(regexp_extract_all(title, '[^\t\n\x0B\f\r\x{85}\pZ]+')[-1], '')),
                  book_id) AS position,
       book_id, title
FROM books
"""
