"""Each query over the shop tables against the same answer written in SQL and
run by DuckDB over the same Parquet files (order-insensitive, floats to nine
significant digits)."""

from __future__ import annotations

import pytest

from kiln.plans import ledger, lists, members, modeling, orders, retail, text
from oracle import assert_same_rows


ODD_CASES = [
    (retail.spend_per_shopper, retail.SPEND_PER_SHOPPER_SQL),
    (retail.join_inner, retail.JOIN_INNER_SQL),
    (retail.join_full, retail.JOIN_FULL_SQL),
    (retail.drop_duplicate_rows, retail.DISTINCT_PURCHASES_SQL),
    (retail.sort_rows, retail.SORTED_SHOPPERS_SQL),
    (retail.max_frequency_total, retail.MAX_FREQUENCY_TOTAL_SQL),
    (text.sort_by_last_word, text.SORT_BY_LAST_WORD_SQL),
    (lists.plan_remainder, lists.PLAN_REMAINDER_SQL),
    (members.member_requests_merge, members.MEMBER_REQUESTS_MERGE_SQL),
    (members.lookup_member_by_username, members.LOOKUP_MEMBER_SQL),
    (ledger.running_balance, ledger.RUNNING_BALANCE_SQL),
    (ledger.ledger_replay, ledger.LEDGER_REPLAY_SQL),
    (ledger.overdraft_periods_job, ledger.OVERDRAFT_PERIODS_SQL),
    (ledger.account_statement, ledger.ACCOUNT_STATEMENT_SQL),
    (modeling.impute_median, modeling.IMPUTE_MEDIAN_SQL),
    (modeling.string_index, modeling.STRING_INDEX_SQL),
    (retail.except_catalogue, retail.EXCEPT_CATALOGUE_SQL),
    (retail.group_sum, retail.GROUP_SUM_SQL),
    (lists.array_edit, lists.ARRAY_EDIT_SQL),
    (lists.picked_within_plan, lists.PICKED_WITHIN_PLAN_SQL),
    (members.update_email_by_username, members.UPDATE_EMAIL_SQL),
    (members.delete_members_by_username, members.DELETE_MEMBERS_SQL),
    (ledger.rejected_ledger_entries, ledger.REJECTED_ENTRIES_SQL),
    (modeling.binary_metrics, modeling.BINARY_METRICS_SQL),
    (modeling.one_hot, modeling.ONE_HOT_SQL),
    (orders.plan_follow_up_job, orders.PLAN_FOLLOW_UP_SQL),
    (orders.planned_together_pairs, orders.PLANNED_PAIRS_SQL),
    (members.book_catalogue_job, members.BOOK_CATALOGUE_SQL),
    (members.member_email_history_job, members.MEMBER_EMAIL_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_tables, query, sql):
    assert_same_rows(query(spark, odd_tables), sql, odd_tables)
