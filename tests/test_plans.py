"""Plan properties: filters reach the Parquet scan, scans read only the
columns a query uses, relational queries stay in the JVM, and only the
bounded catalogue is broadcast by hint."""

from __future__ import annotations

import re

import pytest

from kiln.plans import lists, members, retail, text


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


@pytest.mark.parametrize(
    "query,pushed",
    [
        (retail.filter_age_over, "GreaterThan(age,30)"),
        (retail.filter_price_range, "LessThan(price,400)"),
        (retail.join_right, "EqualTo(channel,phone)"),
        (members.update_email_by_username, "EqualTo(action,update_email)"),
    ],
)
def test_filters_reach_the_scan(spark, tables, query, pushed):
    plan = physical_plan(query(spark, tables))
    assert any(pushed in line for line in scans(plan)), plan


@pytest.mark.parametrize(
    "query,columns",
    [
        (retail.select_columns, {"order_id", "product", "quantity"}),
        (retail.group_sum, {"product", "quantity"}),
        (retail.count_rows, set()),
        (text.word_search, {"doc_id", "text"}),
        (lists.array_search, {"list_id", "quantities"}),
    ],
)
def test_scans_read_only_used_columns(spark, tables, query, columns):
    for line in scans(physical_plan(query(spark, tables))):
        read = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
        names = {field.split(":")[0] for field in read.split(",") if field}
        assert names <= columns, line


@pytest.mark.parametrize(
    "query",
    [retail.spend_per_shopper, retail.join_inner, retail.format_records, text.normalize_text,
     lists.plan_remainder, members.member_requests_merge, retail.classify_quantity_rule],
    ids=lambda q: q.__name__,
)
def test_relational_queries_run_without_python(spark, tables, query):
    plan = physical_plan(query(spark, tables))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan), plan


def test_catalogue_join_broadcasts_the_catalogue(spark, tables):
    plan = physical_plan(retail.join_left(spark, tables))
    assert "BroadcastHashJoin" in plan
    broadcast_part = plan.split("BroadcastExchange", 1)[1]
    assert "product_name" in broadcast_part.split("FileScan", 1)[1].split("\n", 1)[0]


def test_joins_that_keep_unmatched_rows_can_split_busy_keys(spark, tables):
    for query in (retail.join_right, retail.join_full):
        plan = query(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
        assert "RightOuter" not in plan and "FullOuter" not in plan
