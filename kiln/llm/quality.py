"""Line-first cleaning: bad lines go, and documents that lose too much with them.

Each line is judged by itself: does it end like a sentence, or is it navigation, a row of
symbols, shouting, boilerplate or a copy of an earlier line? A document is rejected when
the lines that stay hold too little of its text, and before that when the whole text is
very short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kiln.llm.words import hash_words, texts, window_hashes
from kiln.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Part of the words that the lines that stay must hold.
MIN_KEPT = 0.5

SYMBOLS = b"#*$%&|<>"
# Phrases of lines that belong to a web site rather than its text.
BOILERPLATE = re.compile(
    rb"cookie|privacy policy|terms of (?:use|service)|all rights reserved|enable javascript|lorem ipsum"
    rb"|subscribe to our|sign up for|click here|read more\b|share (?:this|on)\b",
    re.IGNORECASE,
)
# Ends of sentences in many scripts, and of quotations and brackets around them.
_SENTENCE_ENDS = ".!?…。．！？।॥؟۔։።៖"
_ENDS = tuple(c.encode() for c in _SENTENCE_ENDS + ":;：；'\")]»”’」』）")
# The end of a sentence with more text after it. Scripts that need no space there have marks of their own.
_INNER_END = re.compile(r"""[.!?…।॥؟۔։።]["')»”’]*\s|[。！？]""")
# A line of so many words is a paragraph: it may be cut off at its end.
PARAGRAPH_WORDS = 20
_SEPARATORS = re.compile(rb"\s[|>/]+\s")


def _shouts(line: str) -> bool:
    """Whether most letters are capitals; scripts without capitals never shout."""
    capitals = sum(map(str.isupper, line))
    return 5 * capitals > len(line) and 2 * capitals > sum(map(str.isalpha, line))


def line_passes(line: bytes) -> bool:
    """Whether a line reads like text: the rules that need no other line.

    It ends like a sentence, or is a paragraph with whole sentences in it.
    """
    n_words, held = len(line.split()), lambda characters: len(line) - len(line.translate(None, characters))
    if not line.rstrip().endswith(_ENDS) and (n_words < PARAGRAPH_WORDS or not _INNER_END.search(line.decode())):
        return False
    return not (
        4 * held(SYMBOLS) > n_words
        or (held(b"|>/") and 5 * len(_SEPARATORS.findall(line)) > n_words)
        or (n_words >= 5 and _shouts(line.decode()))
        or (n_words < 30 and BOILERPLATE.search(line))
    )


def judge(text: bytes | None) -> dict:
    """The measures of a text, whether it passes, and the text of the lines that stay."""
    text = text or b""
    words = text.split()
    n = len(words)
    codes = np.frombuffer(b"".join(words), np.uint8)
    repeated = np.zeros(n + 1, np.int64)
    if n >= 3:
        _, which, count = np.unique(window_hashes(hash_words(words, n), 3), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[which] > 1)
        repeated[starts] += 1
        repeated[starts + 3] -= 1
    seen: set[bytes] = set()
    kept, copies = [], 0
    for line in text.split(b"\n"):
        if line.strip():
            copy = line in seen
            copies += copy
            seen.add(line)
            if not copy and line_passes(line):
                kept.append(line)
    measures = {
        "n_words": n,
        "word_chars": int(np.count_nonzero((codes & 0xC0) != 0x80)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": copies,
        "n_repeat_words": int(np.count_nonzero(np.cumsum(repeated)[:-1])),
    }
    failed = n < MIN_WORDS or 100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * n
    left = sum(len(line.split()) for line in kept)
    return measures | {"base_failed": failed, "kept": not failed and left >= MIN_KEPT * n, "clean_text": b"\n".join(kept)}


_RESULT = {"n_words": "BIGINT", "word_chars": "BIGINT", "n_symbols": "BIGINT", "n_dup_lines": "BIGINT", "n_repeat_words": "BIGINT", "base_failed": "BOOLEAN", "kept": "BOOLEAN", "clean_text": "STRING"}


def clean_lines(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """Per document: its id, measures, ``base_failed``, ``kept`` and the ``clean_text`` of the lines that stay.

    ``documents`` has ``doc_id`` and ``text``. Words are runs of other characters than ASCII
    white space. ``n_repeat_words`` counts words in runs of three that the text holds twice
    or more, ``n_dup_lines`` lines equal to an earlier one. A null text counts as empty;
    it fails. ``with_text=False`` leaves ``clean_text`` out.
    """
    kinds = {"BIGINT": pa.int64(), "BOOLEAN": pa.bool_(), "STRING": pa.binary()}
    names = [c for c in _RESULT if with_text or c != "clean_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text) for text in texts(batch.column(1))]
            columns = [pa.array([f[c] for f in found], kinds[_RESULT[c]]) for c in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(c.cast(pa.string()) if c.type == pa.binary() else c for c in columns)], ["doc_id", *names]
            )

    return documents.select("doc_id", "text").mapInArrow(run, ", ".join(["doc_id BIGINT", *(f"{c} {_RESULT[c]}" for c in names)]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document of the ``documents`` table, and whether it is kept."""
    return clean_lines(read_table(spark, tables_dir, "documents"), with_text=False)
