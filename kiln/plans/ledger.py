"""Bank ledger queries: exact totals, running balances and the rule-checked
replay of every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import ledger as ops
from kiln.operators import relational
from kiln.session import new_output_path
from kiln.sources.tables import read_table


def global_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total of every ledger amount, as DECIMAL(38,2)."""
    led = read_table(spark, tables_dir, "ledger")
    return relational.global_sum(led, F.col("amount"), "total").select(F.col("total").cast("decimal(38,2)").alias("total"))


GLOBAL_SUM_SQL = "SELECT CAST(SUM(amount) AS DECIMAL(38,2)) AS total FROM ledger"


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: opening amount plus positive deposits so far, after each
    distinct open or deposit entry, in (ts, entry_id) order."""
    led = read_table(spark, tables_dir, "ledger").filter(F.col("kind").isin(ops.OPEN, ops.DEPOSIT))
    # Repeats are exact copies with one account and day, so removing them
    # within the (account, day) partitioning the running total uses costs no
    # extra shuffle.
    led = led.withColumn("day", F.to_date("ts")).repartition("account_id", "day").dropDuplicates()
    credit = F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0)).cast("decimal(38,2)")
    out = ops.running_total(led, ["account_id"], ["ts", "entry_id"], credit, "ts", name="balance", day_column="day")
    return out.select("entry_id", "account_id", "ts", F.col("balance").cast("decimal(38,2)").alias("balance"))


RUNNING_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ledger WHERE kind IN ('open', 'deposit'))
SELECT entry_id, account_id, ts,
       CAST(SUM(CASE WHEN amount > 0 THEN amount ELSE 0 END)
            OVER (PARTITION BY account_id ORDER BY ts, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS balance
FROM d
"""


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.replay(read_table(spark, tables_dir, "ledger"), read_table(spark, tables_dir, "accounts"))


def ledger_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ledger entry with its accept decision and the balance after it."""
    return _replayed(spark, tables_dir).select("entry_id", "account_id", "accepted", "balance")


def rejected_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ledger entries the replay rejects, each with its reason."""
    return _replayed(spark, tables_dir).filter(~F.col("accepted")).select(
        "entry_id", "account_id", "ts", "kind", "reason"
    )


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per account from the replay: opening balance,
    accepted credits, debits and interest, closing balance, rejected count."""
    return ops.monthly_statement(_replayed(spark, tables_dir))


def overdraft_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each account was overdrawn, for how long and how deep, so that the bank can charge for it."""
    return ops.overdraft_periods(_replayed(spark, tables_dir))


def ledger_balance_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replay all accounts, write rejected entries with their reason and the
    balances table, and return the balances (read back)."""
    out = output_dir or new_output_path(spark, "ledger_balance_job")
    replayed = _replayed(spark, tables_dir)
    # The replay is written once; both outputs are derived from that copy.
    replayed.write.mode("errorifexists").parquet(f"{out}/entries")
    entries = spark.read.parquet(f"{out}/entries")
    entries.filter(~F.col("accepted")).select("entry_id", "account_id", "ts", "kind", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{out}/rejected")
    ops.account_summary(entries).write.mode("errorifexists").parquet(f"{out}/balances")
    return spark.read.parquet(f"{out}/balances").select("account_id", "final_balance", "accepted", "rejected")


# The replay written as a recursive query: row n of an account is decided from
# the balance after row n - 1.
_REPLAY_CTE = """
WITH RECURSIVE d AS (SELECT DISTINCT * FROM ledger),
e AS (
  SELECT d.entry_id, d.account_id, d.ts, d.kind, d.amount, d.rate,
         CASE WHEN a.kind = 'savings' THEN 0 ELSE COALESCE(a.overdraft_limit, 0) END AS lim,
         row_number() OVER (PARTITION BY d.account_id ORDER BY d.ts, d.entry_id) AS rn
  FROM d LEFT JOIN accounts a ON d.account_id = a.account_id),
r AS (
  SELECT account_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS BIGINT) AS entry_id,
         CAST(NULL AS TIMESTAMP) AS ts, CAST(NULL AS VARCHAR) AS kind,
         CAST(NULL AS BOOLEAN) AS accepted, CAST(0 AS DECIMAL(38,2)) AS balance,
         CAST(0 AS DECIMAL(38,2)) AS change
  FROM (SELECT DISTINCT account_id FROM e)
  UNION ALL
  SELECT e.account_id, e.rn, e.entry_id, e.ts, e.kind,
         (e.kind IN ('open', 'deposit') AND e.amount > 0)
           OR (e.kind = 'withdraw' AND e.amount > 0 AND e.amount <= r.balance + e.lim)
           OR (e.kind = 'interest' AND e.rate IS NOT NULL) AS accepted,
         CAST(CASE
           WHEN e.kind IN ('open', 'deposit') AND e.amount > 0 THEN r.balance + e.amount
           WHEN e.kind = 'withdraw' AND e.amount > 0 AND e.amount <= r.balance + e.lim THEN r.balance - e.amount
           WHEN e.kind = 'interest' AND e.rate IS NOT NULL THEN r.balance + ROUND(r.balance * e.rate, 2)
           ELSE r.balance END AS DECIMAL(38,2)) AS balance,
         CAST(CASE
           WHEN e.kind IN ('open', 'deposit') AND e.amount > 0 THEN e.amount
           WHEN e.kind = 'withdraw' AND e.amount > 0 AND e.amount <= r.balance + e.lim THEN -e.amount
           WHEN e.kind = 'interest' AND e.rate IS NOT NULL THEN ROUND(r.balance * e.rate, 2)
           ELSE 0 END AS DECIMAL(38,2)) AS change
  FROM r JOIN e ON e.account_id = r.account_id AND e.rn = r.rn + 1)
"""

LEDGER_REPLAY_SQL = _REPLAY_CTE + """
SELECT entry_id, account_id, COALESCE(accepted, false) AS accepted, balance FROM r WHERE rn > 0
"""

ACCOUNT_BALANCES_SQL = _REPLAY_CTE + """
SELECT account_id, arg_max(balance, rn) AS final_balance,
       COUNT(*) FILTER (WHERE COALESCE(accepted, false)) AS accepted,
       COUNT(*) FILTER (WHERE NOT COALESCE(accepted, false)) AS rejected
FROM r WHERE rn > 0 GROUP BY account_id
"""

REJECTED_ENTRIES_SQL = _REPLAY_CTE + """
SELECT r.entry_id, r.account_id, e.ts, e.kind,
       CASE WHEN e.kind IN ('open', 'deposit', 'withdraw') AND e.amount IS NULL THEN 'missing_amount'
            WHEN e.kind IN ('open', 'deposit', 'withdraw') AND e.amount <= 0 THEN 'amount_not_positive'
            WHEN e.kind = 'withdraw' THEN 'over_limit'
            WHEN e.kind = 'interest' THEN 'missing_rate'
            ELSE 'unknown_kind' END AS reason
FROM r JOIN e ON r.entry_id = e.entry_id AND r.account_id = e.account_id
WHERE r.rn > 0 AND NOT COALESCE(r.accepted, false)
"""

ACCOUNT_STATEMENT_SQL = _REPLAY_CTE + """
SELECT account_id, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(arg_max(balance, rn) - SUM(change) AS DECIMAL(38,2)) AS opening,
       CAST(SUM(CASE WHEN accepted AND kind IN ('open', 'deposit') THEN change ELSE 0 END) AS DECIMAL(38,2)) AS credits,
       CAST(SUM(CASE WHEN accepted AND kind = 'withdraw' THEN -change ELSE 0 END) AS DECIMAL(38,2)) AS debits,
       CAST(SUM(CASE WHEN accepted AND kind = 'interest' THEN change ELSE 0 END) AS DECIMAL(38,2)) AS interest,
       CAST(arg_max(balance, rn) AS DECIMAL(38,2)) AS closing,
       COUNT(*) FILTER (WHERE NOT COALESCE(accepted, false)) AS rejected
FROM r WHERE rn > 0 GROUP BY account_id, CAST(date_trunc('month', ts) AS DATE)
"""

OVERDRAFT_PERIODS_SQL = _REPLAY_CTE + """,
p AS (SELECT *, LEAD(ts) OVER w AS next_ts, balance < 0 AND COALESCE(LAG(balance) OVER w, 0) >= 0 AS starts
      FROM r WHERE rn > 0 WINDOW w AS (PARTITION BY account_id ORDER BY rn)),
g AS (SELECT *, SUM(CASE WHEN starts THEN 1 ELSE 0 END) OVER (PARTITION BY account_id ORDER BY rn) AS period FROM p)
SELECT arg_min(entry_id, rn) AS entry_id, account_id, arg_min(ts, rn) AS start_ts,
       max(next_ts) FILTER (WHERE rn = last_rn) AS end_ts, min(balance) AS lowest_balance
FROM (SELECT *, max(rn) OVER (PARTITION BY account_id, period) AS last_rn FROM g WHERE balance < 0)
GROUP BY account_id, period
"""
