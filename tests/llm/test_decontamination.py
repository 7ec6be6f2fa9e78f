"""Benchmark items in documents: as they are, with other parameters, and look-alikes."""

from __future__ import annotations

from kiln.llm import decontamination

ITEM = (
    "A train leaves the station with Alice at 9 and travels 120 km before it stops. "
    "Then the driver asks whether Alice wants to travel another 120 km or go home with her brother today."
)
SHORT = "What is the boiling point of pure water?"


def test_finds_items_with_other_parameters(spark):
    other = ITEM.replace("Alice", "Robert").replace("120 km", "75 miles").replace("at 9", "at 11")
    halves = " ".join(ITEM.split()[:9]) + " and so on " + " ".join(ITEM.split()[-9:])
    rows = [
        (1, f"Before it. {ITEM} After it."), (2, f"some text first: {other.upper().replace('ROBERT', 'Robert')} And more."), (3, halves),
        (4, None), (5, ""), (6, "| ! ?"), (7, "I asked: what is the boiling\n point of pure water"), (None, ITEM), (8, "7 8 9 " * 40),
        (9, "Aa Bb Cc Dd Ee Ff Gg " * 9), (10, f"{ITEM}\n{other}"),
        (11, "so 1 2 3 4 5 6 7 8 9 10 11 12 13 14 it is"), (12, "so 1 2 3 4 5 6 7 8 9 10 11 99 13 14 it is"),
    ]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id BIGINT, text STRING, item_id INT")
    benchmark = spark.createDataFrame([(1, ITEM), (2, SHORT), (3, None), (4, "Why?"), (5, ""), (6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")], "item_id BIGINT, text STRING")
    got = {r.doc_id: r["items"] for r in decontamination.benchmark_matches(documents, benchmark).collect()}
    assert got == {1: [1], 2: [1], 7: [2], 10: [1], 11: [6]}
    assert decontamination.benchmark_matches(documents, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_matches(documents.limit(0), benchmark).count() == 0


def test_contradicting_slots_are_dropped(spark):
    item = "if Tom gives 5 apples to Ann then how many of the 5 apples does Ann keep"
    right = item.replace("5", "8").replace("Ann", "Eve")
    wrong = right.replace("the 8", "the 9")
    documents = spark.createDataFrame([(1, right), (2, wrong)], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    assert [r.doc_id for r in decontamination.benchmark_matches(documents, benchmark).collect()] == [1]


def found_in(spark, item, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    return sorted(r.doc_id for r in decontamination.benchmark_matches(documents, benchmark).collect())


def test_finds_copies_after_text_that_ends_no_sentence(spark):
    rich = "In Rome Anna met Peter and Maria, in Paris Otto met Clara and Hugo, who all left on Monday."
    for item in (SHORT, "In which year did the war end?", rich):
        assert found_in(spark, item, [f"A heading\n{item}", f"Question 5\n{item} More.", f"one two {item.lower()}", "Question 5\nIn which"]) == [0, 1, 2]


def test_finds_lists_of_quantities_with_other_values(spark):
    item = "Anna kauft 3 Äpfel und 5 Birnen, Peter kauft 7 Pflaumen und 9 Kirschen. Wie viele Früchte haben Anna und Peter zusammen?"
    names = item.replace("Anna", "Lena").replace("Peter", "Otto")
    numbers = item.replace("3", "13").replace("5", "4").replace("7", "8")
    wrong = names.replace("Lena und Otto", "Otto und Otto")
    by_chance = "Lena kauft 4 Hefte und 6 Stifte, Otto holt 8 Bücher und 2 Mappen. Das ist alles, was Lena und Otto heute brauchen."
    assert found_in(spark, item, [f"Aufgabe 1\n{names}", numbers, wrong, by_chance]) == [0, 1]
    short = "Anna kauft 3 Äpfel und 5 Birnen, dann kauft Peter 7 Pflaumen"
    assert found_in(spark, short, [short.replace("3", "4").replace("Peter", "Otto"), "Anna 3 Äpfel 5 Birnen Peter 7 Pflaumen"]) == [0]


def test_finds_short_items_where_they_stand_alone(spark):
    found = lambda item, *texts: found_in(spark, item, texts)
    assert found("Who won the war?", "A heading\nWho won the war\nand more", "It ended. WHO won the war? Nobody.", "Tell me who won the war.",
                 "Who won the war of words?", "Who won\nthe war?", "They ask: «Who won the war?»") == [0, 1, 4, 5]
    assert found("Why?", "He left. Why? Nobody knows.", "One\n  Why? \r\nTwo", "why", "Why not?") == [1, 2]
    assert found("Who? Me.", "Who? Me.", "So. Who? Me. Yes.", "who me") == [0, 2]
    assert found("7 + 5 = ?", "7 + 5 = ?", "8 + 5 = ?", "it says 7 + 5 = 12") == [0]
    assert found("How old is Anna now?", "How old is Otto now?", "I know how old is Otto now.", "How old was Anna now?") == [0]


def test_finds_every_whole_passage(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").collect()
    items = [" ".join(r.text.split()) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect() if r.text]
    whole = {r.doc_id for r in documents if r.text and any(i in " ".join(r.text.split()) for i in items)}
    got = {r.doc_id for r in decontamination.contaminated_documents(spark, tables).collect()}
    assert whole and whole <= got and len(got - whole) <= 0.005 * len(documents)
