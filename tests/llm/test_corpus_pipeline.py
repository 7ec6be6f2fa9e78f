"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_languages_decide_what_stays(spark, tmp_path):
    rng = random.Random(2)
    parts = {"en": "the ing and wh th", "es": "ción que el ñar ado", "fi": "kää yys llä uo nen", "xx": "qa zu kpo gbe nda", None: "жы щи ёх цуй эк"}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang].split(), k=rng.randint(1, 3))) for _ in range(60))
    rows = [(text(lang), lang) for lang in list(parts) * 40] + [("12 34", None), (None, "en")]
    docs = spark.createDataFrame(rows, "text STRING, lang STRING")
    assert {r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {"en", "es", "fi", "xx"}
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 160
    assert corpus_pipeline.identify_language(spark, docs.select("text", F.lit(None).cast("string").alias("lang")), "").count() == 200


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices(["the", "ing", "and", "wh", "ble"], k=rng.randint(1, 4))) for _ in range(n))
    item, passage, near = text(30), text(40), text(200)
    rows = {i: text(150) for i in range(40)} | {
        50: None, 51: "", 52: "12 34 | 56", 60: near, 61: near + " more", 62: near.upper(),
        70: f"{text(60)} {passage} {text(60)}", 71: f"{text(60)} {passage} {text(60)}", 80: f"{text(50)} {item} {text(50)}",
    }
    repeated = [*rows.items(), *[(0, rows[0])] * 30]
    documents = spark.createDataFrame([(i, t, "en", f"s{i % 3}", 0) for i, t in repeated], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    documents.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == documents.columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert docs.count() == len(kept[-1]) + 30 * (len(kept) == 1)
    assert rows.keys() - kept[0].keys() == {50, 51, 52}
    assert kept[0].keys() - kept[1].keys() == {61, 62}
    assert kept[1].keys() == kept[2].keys() and passage in kept[2][70] and passage not in kept[2][71]
    assert kept[2].keys() - kept[3].keys() == {80}

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= kept[3].keys() and {r.copy for r in mixed} <= {1, 2, 3}
    words = sum(len(t.split()) for t in kept[3].values())
    assert abs(sum(len(r.text.split()) for r in mixed) - words) < 0.05 * words


def test_other_columns_of_any_type_and_name_are_kept(spark):
    rows = [(1, "a b c", "en", "s", 5, 7, {"k": 2}), (1, "a b c", "en", "s", 5, 6, {"k": 1}), (2, "d e f", "en", "s", 5, 7, {})]
    documents = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, shared INT, kept MAP<STRING, INT>")
    got = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert got.columns == documents.columns
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows[1:], key=lambda r: r[0])
