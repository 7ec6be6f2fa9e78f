"""Language identification on made-up languages and on held-out documents."""

from __future__ import annotations

import random

from kiln.llm import language

SYLLABLES = {"en": "the ing and wh th", "de": "ung ich der sch tz", "es": "ción que el ñar ado", "fr": "eau oui ère les ç", "xx": "qa zu kpo gbe nda"}


def made_up_text(lang, rng, words=60):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)) + "."


def test_tells_families_and_languages_apart(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(lang, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    model = language.fit_languages(spark.createDataFrame([*rows, (900, None, "en"), (901, "12", "en"), (902, "the", None)], "doc_id BIGINT, text STRING, lang STRING"))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"], "xx": ["xx"]}
    new = [(i, made_up_text(lang, rng, 10), lang) for i, lang in enumerate(list(SYLLABLES) * 10)]
    new += [(1000, None, "und"), (1001, "", "und"), (1002, "12 – 3!", "und")]
    got = language.with_language(spark.createDataFrame(new, "doc_id BIGINT, text STRING, score STRING"), model).collect()
    right = {i: lang for i, _, lang in new}
    assert [r.doc_id for r in got if r.lang_pred != right[r.doc_id]] == []
    assert all(0 <= r.score <= 1 for r in got)


def test_copies_of_a_text_teach_once(spark):
    rng = random.Random(3)
    often = {lang: made_up_text(lang, rng) for lang in ("en", "fr")}
    rows = [(often[lang], lang) for lang in often for _ in range(20_000)] + [(made_up_text(lang, rng), lang) for lang in often for _ in range(200)]
    rows += [(str(i), "en") for i in range(20_000)]
    taught = []
    learn, language.LanguageModel = language.LanguageModel, lambda vectors, languages: taught.extend(languages)
    try:
        language.fit_languages(spark.createDataFrame(rows, "text STRING, lang STRING"))
    finally:
        language.LanguageModel = learn
    assert (taught.count("en"), taught.count("fr")) == (201, 201)


def test_nothing_learned_predicts_nothing(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING")
    model = language.fit_languages(empty)
    assert [r.lang_pred for r in language.with_language(spark.createDataFrame([("some text",)], "text STRING"), model).collect()] == ["und"]
    assert language.with_language(empty, model).count() == 0


def test_held_out_accuracy(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    held_out = language.document_languages(spark, tables).where("held_out").join(documents.where("lang IS NOT NULL"), "doc_id").collect()
    assert len(held_out) > 100
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.97 * len(held_out)
