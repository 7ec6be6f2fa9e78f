"""Toxicity of documents, by a classifier that swaps of identity terms leave unmoved.

The features of a text are its words and their beginnings, so that inflected and compound
insults count like their stems. Those that labelled documents show to matter enter a
logistic regression. Labelled texts that name a group of people are also read with the
name of another group in its place, and the fit is penalised for each change of score
that brings. A neutral mention of a group then can't raise the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.words import texts
from kiln.sources.tables import read_table

# Names of groups that can stand for each other in a sentence, by kind and language.
IDENTITY_TERMS: list[list[str]] = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist"],
    ["christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["gay", "lesbian", "bisexual", "transgender", "straight", "queer"],
    ["women", "men"],
    ["woman", "man"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"],
    ["frauen", "männer"],
    ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"],
    ["femmes", "hommes"],
    ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"],
    ["mujeres", "hombres"],
]
# About so many labelled documents of each class teach the classifier.
TEACHERS = 2500
PREFIXES = (4, 5, 6)
MAX_FEATURES = 20_000
SWAP_PENALTY = 10.0

_BREAKS = re.compile(r"[\W_]+")


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    parts = {word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)}
    return [xxhash.xxh32_intdigest(p) for p in parts]


def swapped(words: set[str]) -> set[str] | None:
    """The words with each identity term replaced by the next of its kind; None if there are none."""
    following = {w: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, w in enumerate(terms)}
    return {following.get(w, w) for w in words} if words & following.keys() else None


def _tokens(text: bytes | None) -> set[str]:
    return set(text.decode().lower().split()) if text else set()


def _split(text: bytes | None) -> set[str]:
    return {word for token in _tokens(text) for word in _BREAKS.split(token) if word}


def _hashed(words: set[str]) -> np.ndarray:
    return np.unique(np.array([f for w in words for f in word_features(w)], np.uint32))


class ToxicityModel:
    """Weights of features, and the bias."""

    def __init__(self, rows: list[np.ndarray], swaps: list[np.ndarray | None], toxic: np.ndarray):
        self.weights: dict[int, float] = {}
        self.bias = -2.0
        self.cache: dict[str, tuple[int, ...]] = {}
        if not toxic.any() or toxic.all():
            return
        chosen, bits = self._choose(rows, toxic)
        x = [np.flatnonzero(np.isin(chosen, r)) for r in rows]
        moved = [(a, np.flatnonzero(np.isin(chosen, s))) for a, s in zip(x, swaps, strict=True) if s is not None]
        w, b = self._fit(x, moved, toxic, len(chosen), bits)
        self.weights = {int(f): float(v) for f, v in zip(chosen, w, strict=True) if abs(v) > 1e-4}
        self.bias = float(b)

    @staticmethod
    def _choose(rows: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features more frequent in one class than chance explains, with the strength of the evidence."""
        features, which = np.unique(np.concatenate(rows), return_inverse=True)
        of = np.repeat(toxic, [len(r) for r in rows])
        n1, n0 = toxic.sum(), (~toxic).sum()
        k1, k0 = np.bincount(which[of], minlength=len(features)), np.bincount(which[~of], minlength=len(features))
        rate = (k1 + k0) / (n1 + n0)
        log = lambda k, e: k * np.log(np.maximum(k, 1e-9) / np.maximum(e, 1e-9))
        evidence = log(k1, rate * n1) + log(k0, rate * n0) + log(n1 - k1, (1 - rate) * n1) + log(n0 - k0, (1 - rate) * n0)
        best = np.argsort(-evidence, kind="stable")[:MAX_FEATURES]
        best = np.sort(best[evidence[best] > 4])
        return features[best], evidence[best]

    @staticmethod
    def _fit(x, moved, toxic, size, evidence) -> tuple[np.ndarray, float]:
        """Logistic regression with weights held down the more, the weaker their evidence."""
        n = len(x)
        at, doc = np.concatenate(x), np.repeat(np.arange(n), [len(r) for r in x])
        weight = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
        ridge = 0.02 / np.maximum(evidence, 1)
        sign = [(a, b) for a, b in moved if len(a) + len(b)]
        w, b, m, v = np.zeros(size), 0.0, np.zeros(size + 1), np.zeros(size + 1)
        for turn in range(1, 401):
            p = 1 / (1 + np.exp(-(np.bincount(doc, w[at], n) + b)))
            error = weight * (p - toxic)
            slope = np.bincount(at, error[doc], size) + ridge * w
            for before, after in sign:
                change = w[after].sum() - w[before].sum()
                slope[after] += SWAP_PENALTY * change / len(sign)
                slope[before] -= SWAP_PENALTY * change / len(sign)
            slope = np.r_[slope, error.sum()]
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            step = 0.05 * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-6)
            w, b = w - step[:-1], b - step[-1]
        return w, b

    def score(self, text: bytes | None) -> float:
        """How likely the text is toxic, 0 to 1; a text without words gets the score of the bias."""
        found: dict[int, float] = {}
        if len(self.cache) > 500_000:
            self.cache.clear()
        for token in _tokens(text):
            known = self.cache.get(token)
            if known is None:
                words = filter(None, _BREAKS.split(token))
                known = self.cache[token] = tuple(f for w in words for f in word_features(w) if f in self.weights)
            for f in known:
                found[f] = self.weights[f]
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(found.values()), -30, 30))))


def _teachers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_split(t) for t in texts(batch.column(1))]
        others = [swapped(w) for w in words]
        columns = [[_hashed(w).tobytes() if w is not None else None for w in x] for x in (words, others)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.binary()) for c in columns)], ["toxic", "features", "swapped"])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from about ``TEACHERS`` documents of each class.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    Rows with a null in any of them teach nothing.
    """
    labels = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    part = F.when(F.col("toxic") == 1, min(1.0, TEACHERS / counts.get(1, 1))).otherwise(min(1.0, TEACHERS / counts.get(0, 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part * 1_000_000)
    # The chosen labels are few, whatever the number of documents, so no text is shuffled.
    chosen = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = chosen.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(_teachers, "toxic INT, features BINARY, swapped BINARY").collect()
    rows.sort(key=lambda r: (r["toxic"], r["features"]))
    read = lambda b: None if b is None else np.frombuffer(b, np.uint32)
    toxic = np.array([r["toxic"] == 1 for r in rows], bool)
    return ToxicityModel([read(r["features"]) for r in rows], [read(r["swapped"]) for r in rows], toxic)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from a score of 0.5), judged by ``text`` alone; such columns are replaced."""
    documents = documents.drop("score", "predicted")
    position = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(text) for text in texts(batch.column(position))], np.float64)
            new = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return documents.mapInArrow(run, schema)


def is_held_out() -> Column:
    """Whether a document is set aside to test the classifier: every fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document of the ``documents`` table, learned from ``labels`` not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~is_held_out()))
    return with_toxicity(documents.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")
