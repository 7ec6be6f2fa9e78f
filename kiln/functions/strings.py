"""String column expressions.

Everything here is a built-in Spark expression (JVM-side, inside whole-stage
codegen); no Python runs per row. Positions are 0-based and count code points,
and "white space" means the Unicode White_Space property, not just ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, next line (U+0085) and every space separator (category Z).
# The class is written so that both Java regex and RE2 read it the same way.
WHITESPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
NON_WHITESPACE = r"[^\t\n\x0B\f\r\x{85}\p{Z}]"


def quote_regex(text: str) -> str:
    """A regex matching ``text`` literally (``\\Q...\\E``, with inner ``\\E`` escaped)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def tokens(col: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(col, F.lit(NON_WHITESPACE + "+"), 0)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, F.lit(f"^{WHITESPACE}+|{WHITESPACE}+\\z"), F.lit(""))


def contains_word(col: Column, word: str) -> Column:
    """True when some white-space-delimited token equals ``word`` exactly.

    One regex scan per value: the word must start the text or follow white
    space, and end the text or precede white space.
    """
    pattern = f"(?:^|{WHITESPACE}){quote_regex(word)}(?:\\z|{WHITESPACE})"
    return col.rlike(pattern)


def find_position(col: Column, needle: str, ignore_case: bool = False) -> Column:
    """0-based code-point position of the first occurrence of ``needle``; -1 if
    absent; an empty needle is found at 0."""
    hay, sub = (F.lower(col), F.lower(F.lit(needle))) if ignore_case else (col, F.lit(needle))
    # instr is 1-based and 0 when absent; it finds an empty needle at 1.
    return (F.instr(hay, sub) - F.lit(1)).cast("int")


def count_overlapping(col: Column, needle: str) -> Column:
    """Occurrences of ``needle`` counting overlaps ('aa' occurs 3 times in 'aaaa').

    A zero-width look-ahead match is found at every starting position.
    """
    if not needle:
        raise ValueError("needle must be non-empty")
    return F.regexp_count(col, F.lit(f"(?={quote_regex(needle)})")).cast("int")


def title_case(col: Column) -> Column:
    """Upper-case a letter that starts the text or follows a non-letter; lower-case
    every other letter. Spark's ``initcap`` restarts only after spaces, so the
    text is cut into letter and non-letter runs and each letter run is capitalised."""
    runs = F.regexp_extract_all(col, F.lit(r"(?s)\p{L}+|\P{L}+"), 0)
    return F.array_join(
        F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), F.initcap(r)).otherwise(r)), ""
    )


def capitalize(col: Column) -> Column:
    """First character upper case, the rest lower case."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 2147483647)))


def swap_case(col: Column) -> Column:
    """Invert the case of every letter; other characters stay."""
    chars = F.regexp_extract_all(col, F.lit("(?s)."), 0)
    return F.array_join(
        F.transform(chars, lambda c: F.when(c == F.upper(c), F.lower(c)).otherwise(F.upper(c))), ""
    )


def remove_whitespace(col: Column) -> Column:
    """Drop every white-space character."""
    return F.regexp_replace(col, F.lit(WHITESPACE), F.lit(""))


def replace_char(col: Column, old: str, new: str) -> Column:
    """Replace each occurrence of ``old`` by ``new`` (split-and-join on a single
    delimiter keeps empty fields, so two spaces give two hyphens)."""
    return F.replace(col, F.lit(old), F.lit(new))


def split_exact(col: Column, n: int) -> tuple[Column, Column]:
    """Parse into exactly ``n`` white-space-separated fields.

    Returns ``(fields, ok)``: ``fields`` is the token array when there are
    exactly ``n`` tokens, else null; ``ok`` says which (false for null input).
    """
    toks = tokens(col)
    ok = F.coalesce(F.size(toks) == F.lit(n), F.lit(False))
    return F.when(ok, toks), ok


def char_at(col: Column, pos: int) -> Column:
    """Character at 0-based ``pos``; null when out of range."""
    return F.when(F.length(col) > F.lit(pos), F.substring(col, pos + 1, 1))


def slice_chars(col: Column, start: int, end: int) -> Column:
    """Characters ``start`` up to but not including ``end`` (0-based, clipped)."""
    if start < 0 or end < 0:
        raise ValueError("slice bounds must be non-negative")
    return F.substring(col, start + 1, max(end - start, 0))


def replace_at(col: Column, pos: int, char: str) -> Column:
    """A copy with the character at 0-based ``pos`` replaced; null when out of range."""
    return F.when(F.length(col) > F.lit(pos), F.overlay(col, F.lit(char), F.lit(pos + 1), F.lit(1)))


def pad_left_aligned(col: Column, width: int, fill: str = " ") -> Column:
    """Pad on the right to ``width``; longer text is never cut."""
    return F.rpad(col, F.greatest(F.length(col), F.lit(width)), fill)


def pad_right_aligned(col: Column, width: int, fill: str = " ") -> Column:
    """Pad on the left to ``width``; longer text is never cut."""
    return F.lpad(col, F.greatest(F.length(col), F.lit(width)), fill)


def pad_centred(col: Column, width: int, fill: str = " ") -> Column:
    """Centre in ``width``: margin ``m = max(0, width - length)``, left pad
    ``m div 2`` plus one when ``m`` and ``width`` are both odd; never cuts."""
    m = F.greatest(F.lit(0), F.lit(width) - F.length(col))
    left = F.floor(m / 2).cast("int") + F.when((m % 2 == 1) & F.lit(width % 2 == 1), 1).otherwise(0)
    return F.concat(F.repeat(F.lit(fill), left), col, F.repeat(F.lit(fill), m - left))
