"""Language of documents: first the family, then the language within it.

A text is a vector of its letter trigrams. One linear support vector machine for each
family tells it from the others. Within a family, where languages are close, one machine
for each pair of languages decides between the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.llm.words import texts
from kiln.sources.tables import read_table

# Language families by ISO 639-1 code. Other languages are families of their own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "rm", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "celtic": ["br", "cy", "ga", "gd"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
}
UNDETERMINED = "und"
# About so many different labelled texts of each language teach the machines.
TEACHERS = 300
ACCEPTED = 0.5
FEATURES = 4096

# ASCII letters in lower case and the bytes of all other characters; the rest is white space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (re.search(rb"[A-Za-z]", text) is not None or any(map(str.isalpha, text.decode())))


def features(text: bytes) -> np.ndarray:
    """The square roots of hashed trigram counts, at unit length."""
    codes = np.frombuffer(b" " + b" ".join(text.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    grams = (codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    vector = np.sqrt(np.bincount(grams, minlength=FEATURES)).astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, turns: int = 300, cost: float = 50.0) -> np.ndarray:
    """Weights, the bias last, of a linear support vector machine with squared hinge loss.

    Both classes have the same weight together. Accelerated gradient descent.
    """
    rows = np.c_[rows, np.ones(len(rows), np.float32)]
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    now = ahead = np.zeros(rows.shape[1], np.float32)
    step = 1 / (1 + 4 * cost)  # rows have a squared length of 2
    for turn in range(turns):
        missed = np.maximum(0, 1 - sign * (rows @ ahead))
        new = ahead - step * (ahead - 2 * cost * ((weight * missed * sign) @ rows))
        now, ahead = new, new + turn / (turn + 3) * (new - now)
    return now


class LanguageModel:
    """Machines for families and pairs of languages."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        by_language = {code: family for family, codes in FAMILIES.items() for code in codes}
        self.families: dict[str, list[str]] = {}
        for language in sorted(set(languages)):
            self.families.setdefault(by_language.get(language, language), []).append(language)
        spoken = np.array(languages)
        self.names = list(self.families)
        of = {language: family for family, members in self.families.items() for language in members}
        family = np.array([of[x] for x in languages])
        machines = [fit_machine(rows, family == f) for f in self.names] if len(self.names) > 1 else []
        self.pairs: list[tuple[str, str]] = [p for members in self.families.values() for p in combinations(members, 2)]
        for a, b in self.pairs:
            both = (spoken == a) | (spoken == b)
            machines.append(fit_machine(rows[both], spoken[both] == a))
        self.machines = np.array(machines, np.float32).reshape(len(machines), FEATURES + 1)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and how sure it is, 0 to 1: the least sure of the decisions that led to it.

        Below ``ACCEPTED`` if no family's machine takes the text for its own.
        """
        if not self.names or not has_letter(text):
            return UNDETERMINED, 0.0
        margins = self.machines[:, :-1] @ features(text) + self.machines[:, -1]
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -10, 10)))
        several = len(self.names) > 1
        best = int(np.argmax(margins[: len(self.names)])) if several else 0
        score = float(sure[best]) if several else 1.0
        members = self.families[self.names[best]]
        won = dict.fromkeys(members, 0)
        least = dict.fromkeys(members, 1.0)
        for (a, b), p in zip(self.pairs, sure[len(self.names) * several :], strict=True):
            if a in won:
                won[a if p >= 0.5 else b] += 1
                least[a], least[b] = min(least[a], float(p)), min(least[b], 1 - float(p))
        language = max(members, key=lambda x: (won[x], least[x]))
        return language, min(score, max(least[language], ACCEPTED))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(lang, features(text).tobytes()) for lang, text in zip(batch.column(0).to_pylist(), texts(batch.column(1)), strict=True) if has_letter(text)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "vector"])


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``TEACHERS`` documents of each language.

    Copies of a text teach once; rows without a language or a letter teach nothing.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    part = F.lit(0.0)
    for lang, n in counts.items():
        part = F.when(F.col("lang") == lang, min(1.0, TEACHERS / n)).otherwise(part)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part * 1_000_000)
    rows = sorted(map(tuple, chosen.select("lang", "text").distinct().mapInArrow(_vectors, "lang STRING, vector BINARY").collect()))
    return LanguageModel(np.array([np.frombuffer(r[1], np.float32) for r in rows]).reshape(-1, FEATURES), [r[0] for r in rows])


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, judged by ``text`` alone; columns of those names are replaced.

    ``und`` and 0 where the text is null or has no letter, or no language was learned.
    """
    documents = documents.drop("lang_pred", "score")
    position = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in texts(batch.column(position))]
            new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "lang_pred", "score"])

    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(run, schema)


def is_held_out() -> Column:
    """Whether a document is set aside to test the machines: every fourth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document of the ``documents`` table, learned from those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents.where(~is_held_out() & F.col("doc_id").isNotNull()).select("lang", "text"))
    return with_language(documents.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")
