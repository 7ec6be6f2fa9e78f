"""Line rules and measures of documents."""

from __future__ import annotations

import random
import re

from kiln.llm import quality


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    with_word = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line)]
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        sum(lines[i] in lines[:i] for i in with_word), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_measures_match_brute_force(spark):
    rng = random.Random(7)
    pieces = ["a", "bé", "c|", "\n", "\n", " ", "\t", "ß&", "日本", "\x0b", "\xa0", "x y z. "]
    rows = [(i, "".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(200))), 1) for i in range(80)]
    rows += [(100, None, 1), (101, "", 1), (102, " \n ", 1)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, kept INT")
    got = {r[0]: tuple(r)[1:7] for r in quality.clean_lines(documents).collect()}
    assert got == {doc: brute_force(text) for doc, text, _ in rows}
    assert quality.clean_lines(documents.limit(0)).count() == 0


def test_bad_lines_go_and_bad_documents_with_them():
    rng = random.Random(1)
    prose = "\n".join(" ".join(f"word{rng.randrange(10**6)}" for _ in range(10)) + "." for _ in range(8))
    menu, shouting, symbols = "Home | News | Sport | About us | Contact.", "BUY NOW AND SAVE A LOT TODAY!!", "x%%% y*** z### a$$$ b&&& c."
    found = quality.judge(f"{menu}\n{prose}\n{shouting}\n{prose.splitlines()[0]}\nWe use cookies.\n{symbols}\nno end".encode())
    assert found["kept"] and found["clean_text"].decode() == prose
    for line in (menu, shouting, symbols):
        lines = "\n".join(re.sub(r"(\w{3,})", rf"\g<1>{'X' if line.isupper() else 'x'}{i}", line) for i in range(30))
        assert not quality.judge(f"{prose}\n{lines}".encode())["kept"]


def test_good_texts_of_many_scripts_and_cut_paragraphs_stay():
    """Sentences made up for the test from the words of one, in ever new orders."""
    rng = random.Random(6)
    sentences = {
        "hi": "हमारे गाँव के पास एक पुरानी नदी बहती है और लोग वहाँ रहते हैं।",
        "ru": "Министры стран НАТО и ООН встретились вчера и обсудили новые договоры.",
        "zh": "这 座 城市 有 很多 桥 ， 人们 每天 都 从 这里 经过 吗？",
        "ar": "هل زار المدينة القديمة كثير من الناس في الصيف الماضي؟",
        "en": "The old bridge was closed while workers repaired its northern arch.",
    }
    for language, sentence in sentences.items():
        words, end = sentence[:-1].split(), sentence[-1]
        lines = [" ".join(rng.sample(words, len(words)) + [str(i)]) + end for i in range(12)]
        assert quality.judge("\n".join(lines).encode())["kept"], language
        assert quality.judge(" ".join(lines)[:-3].encode())["kept"], language
    assert not quality.line_passes("КУПИТЕ СЕЙЧАС И СЭКОНОМЬТЕ МНОГО ДЕНЕГ!".encode())
    assert not quality.line_passes(" ".join(f"item{i}" for i in range(40)).encode())


def test_agrees_with_quality_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality.document_quality(spark, tables).join(labels, "doc_id").where("NOT base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.95 * len(rows)
