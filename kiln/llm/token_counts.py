"""Token counts of texts, each distinct text encoded once for all runs.

A cache holds the count of each text that was ever encoded, under the digests of the text
and of the tokenizer. Counting a table joins its digests with the cache, encodes one copy of
each text that is not there, appends these counts and joins again. The cache is a folder of
Parquet files that only grows. Its rows are facts: a run that broke off or ran beside another
leaves rows that are right or that come twice, and both are harmless.

Texts are compared as they are, with null as the empty text: a tokenizer may tell apart
whatever a stronger normalisation would make equal.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import new_output_path
from kiln.sources.tables import read_table

# Words whose counts a Python worker remembers.
REMEMBERED_WORDS = 500_000

_CACHE = "digest BINARY, n_tokens BIGINT, tokenizer STRING"
# A space inside a run of white space, where the next word's tokens do not surely begin.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


def _words_apart(spec: dict) -> bool:
    """Whether a tokenizer always begins a new token at a space that ends a word."""
    pre = spec.get("pre_tokenizer") or {}
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"])
    return pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre["add_prefix_space"] and not spec["normalizer"] and plain


@functools.lru_cache(maxsize=2)
def token_counter(kind: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts, from the bytes of a ``.json`` or ``.model`` file."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda batch: [len(ids) for ids in pieces.encode(batch, num_threads=1)]
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda batch: [len(x) for x in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
    if not _words_apart(json.loads(content)):
        return encode
    known: dict[str, int] = {}

    def count(batch: list[str]) -> list[int]:
        """Words that were seen before are looked up, the others of a text are encoded as a shorter text."""
        split = [[text] if _INNER_SPACE.search(text) else text.split(" ") for text in batch]
        if len(known) < REMEMBERED_WORDS:
            new = list(set().union(*(words[1:] for words in split)).difference(known))
            known.update(zip(new, encode([f" {word}" for word in new]), strict=True))
        rest = encode([" ".join([words[0], *(w for w in words[1:] if w not in known)]) for words in split])
        return [n + sum(known.get(w, 0) for w in words[1:]) for n, words in zip(rest, split, strict=True)]

    return count


def _encoded(kind: str, content: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(kind, content)
        for batch in batches:
            found = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            counts = pa.array(count(list(found.values())), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), counts], ["digest", "n_tokens"])

    return run


def with_token_counts(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row of ``documents`` (``doc_id``, ``text``).

    ``tokenizer`` is a file of the ``tokenizers`` library (``.json``) or of ``sentencepiece``
    (``.model``) that the driver can read; it is sent to the tasks. Begin, end and other special
    tokens are not added; special strings inside a text are handled as the library does by
    default. ``cache`` is a folder that all executors reach; it is made if it doesn't exist. Null
    and empty texts have no tokens. Repeated rows and null ids are kept; other columns are not.
    """
    spark = documents.sparkSession
    kind = os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as file:
        content = file.read()
    library = "sentencepiece" if kind == ".model" else "tokenizers"
    name = hashlib.sha256(f"{library} {version(library)} ".encode() + content).hexdigest()

    spark.createDataFrame([], _CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    stored = lambda: (
        spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == name).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    text = F.coalesce("text", F.lit(""))
    whole = documents.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    path = new_output_path(spark, "text-digests")
    whole.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")).write.parquet(path)
    keyed = spark.read.schema("doc_id BIGINT, digest BINARY, n_bytes BIGINT").parquet(path)

    # Of equal texts the one with the smallest id is encoded.
    missing = keyed.groupBy(F.col("digest").alias("missing")).agg(F.min("doc_id").alias("of")).join(
        stored(), F.col("missing") == F.col("digest"), "left_anti"
    )
    (
        whole.join(missing, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("of")))
        .select("digest", "text")
        .mapInArrow(_encoded(kind, content), "digest BINARY, n_tokens BIGINT")
        .distinct()  # rows that repeat both id and text may be encoded once by each task
        .withColumn("tokenizer", F.lit(name))
        .write.mode("append").partitionBy("tokenizer").parquet(cache)
    )
    # Written first: Spark can split a text with very many copies only in a join of plain tables.
    path = new_output_path(spark, "text-counts")
    stored().write.parquet(path)
    counts = spark.read.schema("digest BINARY, n_tokens BIGINT").parquet(path)
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer: str | None = None, cache: str | None = None, limit: int = 1024
) -> DataFrame:
    """Token counts of the ``documents`` table, and which texts have more than ``limit`` tokens.

    Without a ``tokenizer`` the byte-level vocabulary in the folder ``TOKENIZER_DIR`` is used,
    without a ``cache`` a new one.
    """
    counts = with_token_counts(
        read_table(spark, tables_dir, "documents"),
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        cache or new_output_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
