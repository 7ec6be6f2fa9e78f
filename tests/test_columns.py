"""Column functions against Python's own string, list and integer semantics,
on rows the tests build (including nulls, empty values and odd characters)."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kiln.functions import arrays, conditional, numeric, strings

WS = "\t\n\x0b\x0c\r\x85\xa0        　 "


def py_tokens(s):
    out, cur = [], ""
    for ch in s:
        if ch in WS:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur:
        out.append(cur)
    return out


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


TEXTS = [
    "the cat",
    "theory the",
    "a\tthe b",
    "the.",
    "xthe",
    "",
    "  the  ",
    "Thé the　end",
    "line\nthe",
    None,
]


@pytest.mark.parametrize("text", TEXTS)
def test_contains_word_matches_token_membership(spark, text):
    got = one(spark, text, strings.contains_word(F.col("s"), "the"))
    assert got == (None if text is None else "the" in py_tokens(text))


def test_tokens_and_split_exact(spark):
    rows = [("Ana  Souza",), (" \tJosé Silva ",), ("one",), ("a b c",), (None,), ("",)]
    df = spark.createDataFrame(rows, "s string")
    fields, ok = strings.split_exact(F.col("s"), 2)
    got = [(r.f, r.ok) for r in df.select(fields.alias("f"), ok.alias("ok")).collect()]
    assert got == [(["Ana", "Souza"], True), (["José", "Silva"], True), (None, False), (None, False),
                   (None, False), (None, False)]


@pytest.mark.parametrize(
    "text,needle,count",
    [("aaaa", "aa", 3), ("banana banana banana", "a", 9), ("abcabc", "abc", 2), ("", "a", 0),
     ("a.b.c", ".", 2), ("x\\Ey\\E", "\\E", 2), (None, "a", None)],
)
def test_count_overlapping(spark, text, needle, count):
    assert one(spark, text, strings.count_overlapping(F.col("s"), needle)) == count


@pytest.mark.parametrize(
    "text,needle,ignore,pos",
    [("banana", "b", False, 0), ("banana", "na", False, 2), ("Banana", "b", False, -1),
     ("Banana", "b", True, 0), ("abc", "", False, 0), ("ãé b", "b", False, 3), (None, "b", False, None)],
)
def test_find_position(spark, text, needle, ignore, pos):
    assert one(spark, text, strings.find_position(F.col("s"), needle, ignore)) == pos


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.text(alphabet="ab A\tÉé-1'ç ", max_size=12))
def test_strip_title_swap_against_python(spark, s):
    df = spark.createDataFrame([(s,)], "s string")
    r = df.select(
        strings.strip(F.col("s")).alias("strip"),
        strings.title_case(F.col("s")).alias("title"),
        strings.swap_case(F.col("s")).alias("swap"),
        strings.remove_whitespace(F.col("s")).alias("nows"),
    ).first()
    assert r["strip"] == s.strip(WS)
    assert r["swap"] == s.swapcase()
    assert r["nows"] == "".join(ch for ch in s if ch not in WS)
    expected_title, prev_letter = "", False
    for ch in s:
        expected_title += (ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch
        prev_letter = ch.isalpha()
    assert r["title"] == expected_title


@pytest.mark.parametrize("name", ["Ana", "", "x" * 31, "Joãozinho da Silva", None])
def test_padding_never_cuts(spark, name):
    r = spark.createDataFrame([(name,)], "s string").select(
        strings.pad_left_aligned(F.col("s"), 30).alias("l"),
        strings.pad_right_aligned(F.col("s"), 30).alias("r"),
        strings.pad_centred(F.col("s"), 30).alias("c"),
    ).first()
    if name is None:
        assert r["l"] is None and r["r"] is None and r["c"] is None
        return
    assert r["l"] == name.ljust(30) and r["r"] == name.rjust(30)
    m = max(0, 30 - len(name))
    assert r["c"] == " " * (m // 2) + name + " " * (m - m // 2)


def test_slices_and_positions(spark):
    df = spark.createDataFrame([("Hello world",), ("",), ("abc",), (None,)], "s string")
    got = df.select(
        strings.char_at(F.col("s"), 0).alias("first"),
        strings.slice_chars(F.col("s"), 0, 5).alias("part"),
        strings.replace_at(F.col("s"), 0, "*").alias("mut"),
        F.reverse("s").alias("rev"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("H", "Hello", "*ello world", "dlrow olleH"),
        (None, "", None, ""),
        ("a", "abc", "*bc", "cba"),
        (None, None, None, None),
    ]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=-10**15, max_value=10**15), st.sampled_from([100, 2, -2, 7, -100, 1]))
def test_floor_divmod_matches_python(spark, a, d):
    q, r = numeric.floor_divmod(F.col("a"), d)
    row = spark.createDataFrame([(a,)], "a bigint").select(q.alias("q"), r.alias("r")).first()
    assert (row["q"], row["r"]) == divmod(a, d)


def test_floor_divmod_examples_and_null(spark):
    q, r = numeric.floor_divmod(F.col("a"), 2)
    rows = spark.createDataFrame([(-7,), (7,), (None,)], "a bigint").select(q, r).collect()
    assert [tuple(x) for x in rows] == [(-4, 1), (3, 1), (None, None)]
    q, r = numeric.floor_divmod(F.col("a"), -2)
    assert tuple(spark.createDataFrame([(7,)], "a bigint").select(q, r).first()) == (-4, -1)


def test_percent_off_is_exact(spark):
    df = spark.createDataFrame([(3500, 10), (999, 33), (1, 50), (None, 10), (100, None)], "p int, d int")
    got = [r[0] for r in df.select(numeric.percent_off(F.col("p"), F.col("d"))).collect()]
    assert [None if g is None else str(g) for g in got] == ["3150.00", "669.33", "0.50", None, None]


LISTS = [[1, 2, 3, 2], [1, 3, 4], [], [None, 2, None], [2], [5, None, 1], None]


@pytest.mark.parametrize("xs", LISTS)
def test_array_edits_against_python_lists(spark, xs):
    df = spark.createDataFrame([(xs,)], "q array<int>")
    q = F.col("q")
    r = df.select(
        arrays.append(q, 1).alias("append"),
        arrays.add_if_absent(q, 1).alias("add"),
        arrays.insert_at(q, 2, 6).alias("insert"),
        arrays.remove_first(q, 2).alias("remove"),
        arrays.pop_last(q).alias("pop"),
        arrays.index_of(q, 2).alias("index"),
        arrays.count_of(q, 2).alias("count"),
        arrays.element_at0(q, 3).alias("at"),
        arrays.sort_nulls_last(q).alias("sorted"),
        arrays.evens(q).alias("evens"),
        arrays.capped(q, 1).alias("capped"),
    ).first()
    if xs is None:
        assert all(v is None for v in r)
        return
    ins = list(xs)
    ins.insert(2, 6)
    rem = list(xs)
    if 2 in rem:
        rem.remove(2)
    assert r["append"] == xs + [1]
    assert r["add"] == (xs if 1 in xs else xs + [1])
    assert r["insert"] == ins
    assert r["remove"] == rem
    assert r["pop"] == xs[:-1]
    assert r["index"] == (xs.index(2) if 2 in xs else -1)
    assert r["count"] == xs.count(2)
    assert r["at"] == (xs[3] if len(xs) > 3 else None)
    assert r["sorted"] == sorted(v for v in xs if v is not None) + [None] * xs.count(None)
    assert r["evens"] == [v for v in xs if v is not None and v % 2 == 0]
    assert r["capped"] == [None if v is None else min(v, 1) for v in xs]


def test_all_within_and_null_elements(spark):
    rows = [(["a", "b"], ["a"]), (["a", None], ["a", None]), (["a"], ["b"]), (["a"], []), (["a"], None)]
    df = spark.createDataFrame(rows, "planned array<string>, picked array<string>")
    got = [r[0] for r in df.select(arrays.all_within(F.col("picked"), F.col("planned"))).collect()]
    assert got == [True, True, False, True, None]


def test_first_match_and_recode(spark):
    df = spark.createDataFrame([(3,), (4,), (8,), (22,), (0,), (-3,), (None,)], "q int")
    q = F.col("q")
    even = q % 2 == 0
    rules = [(q % 2 != 0, "Weird"), (even & (q >= 2) & (q <= 5), "Not Weird"), (even & (q >= 6) & (q <= 20), "Weird"),
             (even & (q > 20), "Not Weird")]
    got = [r[0] for r in df.select(conditional.first_match(rules)).collect()]
    assert got == ["Weird", "Not Weird", "Weird", "Not Weird", None, "Weird", None]
    ch = spark.createDataFrame([("web",), ("Web",), (" web",), (None,), ("phone",)], "c string")
    got = [r[0] for r in ch.select(conditional.recode(F.col("c"), {"web": "online", "phone": "offline"}, "other")).collect()]
    assert got == ["online", "other", "other", None, "offline"]
