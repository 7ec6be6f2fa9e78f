"""Account ledgers: running balances and a rule-checked replay.

``running_total`` is a prefix sum, so it splits: each account's history is cut
into day chunks, every chunk is summed on its own, and a small table of chunk
totals (one row per account and day) supplies each chunk's starting offset. A
single account holding a large share of all entries is therefore spread over
as many tasks as it has active days.

``replay`` is a fold: interest depends on the balance before it, and a rejected
withdrawal changes every later decision. But most of an account's history needs no
decision. It is cut into segments at each interest and after a bounded number of
entries, and each segment is summed up by its net change and its lowest point. An
account's segments are then walked in order: one whose lowest point stays within the
limit is accepted as a whole, and only the others are replayed entry by entry. Summing
up and working out each entry's balance are spread over all tasks, however many entries
one account has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import stored

# The fold below runs in Python workers; ship this module's code with it so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Entry kinds recognised by the replay, matched exactly.
OPEN, DEPOSIT, WITHDRAW, INTEREST = "open", "deposit", "withdraw", "interest"

# About so many entries of an account are summed up by one task, and so many by one segment at most.
CHUNK_ENTRIES = 20_000
SEGMENT_ENTRIES = 2_000

# Reasons written next to rejected entries.
REASON_UNKNOWN_KIND = "unknown_kind"
REASON_MISSING_AMOUNT = "missing_amount"
REASON_MISSING_RATE = "missing_rate"
REASON_NOT_POSITIVE = "amount_not_positive"
REASON_OVER_LIMIT = "over_limit"


def running_total(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    value: Column,
    ts: str,
    name: str = "running",
    day_column: str | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over each partition's rows up to and
    including the current one, in ``order`` (whose first column is ``ts``).

    Exact for decimals. Work is split by (partition, day of ``ts``). When the
    input already carries the day of ``ts`` in ``day_column`` (for example
    because it was clustered by it), that column is used, so an existing
    clustering by (partition, day) saves the shuffle.
    """
    part = list(partition)
    chunked = df.withColumn("__v", value)
    chunked = (
        chunked.withColumnRenamed(day_column, "__day")
        if day_column
        else chunked.withColumn("__day", F.to_date(F.col(ts)))
    )
    keys = part + ["__day"]
    local = chunked.withColumn(
        "__local",
        F.sum("__v").over(
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = chunked.groupBy(*keys).agg(F.sum("__v").alias("__chunk"))
    offsets = totals.select(
        *keys,
        F.coalesce(
            F.sum("__chunk").over(
                Window.partitionBy(*part).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__offset"),
    )
    out = local.join(offsets, keys, "inner").withColumn(name, F.col("__offset") + F.col("__local"))
    return out.drop("__v", "__day", "__local", "__offset")


def _round_half_up_div(x: int, d: int) -> int:
    """``x / d`` rounded to the nearest integer, halves away from zero."""
    q, r = divmod(abs(x), d)
    if 2 * r >= d:
        q += 1
    return q if x >= 0 else -q


_WALKED = "ARRAY<STRUCT<start: BIGINT, interest: BIGINT, balances: ARRAY<BIGINT>>>"


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk each account's segments in order and say from which balance each one starts.

    Rows are (account_id, chunk, net, low, rate_micro, limit_cents, changes). One row comes out for each chunk,
    with its segments. ``balances`` after each entry are there only for segments that reject some.
    """
    key, balance, segments = None, 0, []
    kind = pa.list_(pa.struct([("start", pa.int64()), ("interest", pa.int64()), ("balances", pa.list_(pa.int64()))]))

    def out(done: list) -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), kind), strict=True)], ["account_id", "chunk", "segments"]
        )

    for batch in batches:
        done = []
        changes = batch.column(6)
        for i, (account, chunk, net, low, rate, limit) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(6)), strict=True)):
            if (account, chunk) != key:
                if key:
                    done.append((*key, segments))
                balance = balance if key and account == key[0] else 0
                key, segments = (account, chunk), []
            interest = 0 if rate is None else _round_half_up_div(balance * rate, 1_000_000)
            balance += interest
            balances = None
            start = balance
            if low is None or balance + low >= -limit:
                balance += net
            else:
                balances = []
                for change in changes[i].values.field(1).to_pylist():
                    if change >= 0 or balance + change >= -limit:
                        balance += change
                    balances.append(balance)
            segments.append((start, interest, balances))
        if done:
            yield out(done)
    if key:
        yield out([(*key, segments)])


def _with_changes(entries: DataFrame) -> DataFrame:
    """Add ``reason``, why an entry is rejected whatever the balance (else null), and
    ``change_cents``, what it adds to the balance if accepted (0 for interest)."""
    kind, amount = F.col("kind"), F.col("amount_cents")
    reason = (
        F.when(
            kind.isin(OPEN, DEPOSIT, WITHDRAW),
            F.when(amount.isNull(), REASON_MISSING_AMOUNT).when(amount <= 0, REASON_NOT_POSITIVE),
        )
        .when(kind == INTEREST, F.when(F.col("rate_micro").isNull(), REASON_MISSING_RATE))
        .otherwise(REASON_UNKNOWN_KIND)
    )
    change = F.when(F.col("reason").isNotNull() | (kind == INTEREST), 0).when(kind == WITHDRAW, -amount).otherwise(amount)
    return entries.withColumn("reason", reason).withColumn("change_cents", change.cast("bigint"))


def _segmented(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The distinct entries with their ``chunk`` of the account's history and their ``segment`` of it (from 1).

    ``number`` is an entry's place in its segment, ``so_far`` the sum of the changes up to it there.
    """
    limit = F.when(F.col("kind") == "savings", 0).otherwise(F.coalesce((F.col("overdraft_limit") * 100).cast("bigint"), F.lit(0)))
    day = F.date_diff(F.to_date("ts"), F.lit("1970-01-01"))
    ledger = ledger.where("account_id IS NOT NULL AND ts IS NOT NULL")
    # How many days of an account make a chunk. Written first, as Spark can split a busy account only in a join of plain tables.
    sizes = ledger.groupBy("account_id").agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count("*").alias("n"))
    sizes = sizes.join(accounts.select("account_id", limit.cast("bigint").alias("limit_cents")), "account_id", "left").select(
        "account_id", "first_day", F.coalesce("limit_cents", F.lit(0)).cast("bigint").alias("limit_cents"),
        F.ceil((F.col("last_day") - F.col("first_day") + 1) * CHUNK_ENTRIES / F.col("n")).alias("days"),
    )
    sizes = stored(sizes, "ledger-accounts")

    # Exact integers (cents, millionths), so that no step sees a float.
    entries = ledger.join(sizes, "account_id").select(
        "entry_id", "account_id", "ts", "kind",
        (F.col("amount") * 100).cast("bigint").alias("amount_cents"), (F.col("rate") * 1_000_000).cast("bigint").alias("rate_micro"),
        "limit_cents", F.floor((day - F.col("first_day")) / F.col("days")).alias("chunk"),
    )
    entries = _with_changes(entries.repartition("account_id", "chunk").dropDuplicates())
    up_to_here = Window.orderBy("ts", "entry_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_chunk, in_segment = (up_to_here.partitionBy("account_id", "chunk", *more) for more in ([], ["segment"]))
    starts = F.col("pays_interest") | (F.col("number") % SEGMENT_ENTRIES == 1)
    return (
        entries.withColumn("pays_interest", (F.col("kind").eqNullSafe(INTEREST)) & F.col("reason").isNull())
        .withColumn("number", F.count("*").over(in_chunk))
        .withColumn("segment", F.count_if(starts).over(in_chunk).cast("int"))
        .withColumn("number", F.count("*").over(in_segment).cast("int"))
        .withColumn("so_far", F.sum("change_cents").over(in_segment))
    )


def _walked(entries: DataFrame) -> DataFrame:
    """``segments`` of each ``account_id`` and ``chunk``, with the balance that each one starts from."""
    summed = entries.groupBy("account_id", "chunk", "segment").agg(
        F.sum("change_cents").alias("net"),
        F.min(F.when(F.col("change_cents") < 0, F.col("so_far"))).alias("low"),
        F.max(F.when(F.col("pays_interest"), F.col("rate_micro"))).alias("rate_micro"),
        F.max("limit_cents").alias("limit_cents"),
        F.sort_array(F.collect_list(F.struct("number", "change_cents"))).alias("changes"),
    )
    return (
        summed.repartition("account_id").sortWithinPartitions("account_id", "chunk", "segment").drop("segment")
        .mapInArrow(_walk, f"account_id BIGINT, chunk BIGINT, segments {_WALKED}")
    )


def replay(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replay every distinct ledger entry per account in (ts, entry_id) order.

    Rules: ``open``/``deposit`` add a positive amount; ``withdraw`` of a positive
    amount is accepted when ``amount <= balance + limit`` (the account's
    overdraft limit; 0 for savings, missing accounts or a null limit);
    ``interest`` adds ``balance * rate`` rounded half up to cents; everything
    else is rejected and leaves the balance unchanged. Entries without an account
    or a ``ts`` are left out.

    Returns one row per distinct entry: ``entry_id, account_id, ts, kind,
    accepted, reason, change, balance`` with ``change`` and ``balance`` the
    exact ``DECIMAL(38,2)`` change the entry made and the balance after it.
    """
    entries = _segmented(ledger, accounts)
    place = F.col("number") - 1
    replayed = (
        entries.join(_walked(entries), ["account_id", "chunk"])
        .withColumn("in", F.get("segments", F.col("segment") - 1))
        .withColumn("after", F.coalesce(F.get("in.balances", place), F.col("in.start") + F.col("so_far")))
        .withColumn("refused", (F.col("change_cents") < 0) & (F.col("after") == F.coalesce(F.get("in.balances", place - 1), F.col("in.start"))))
    )
    # In a segment accepted as a whole no withdrawal is refused, even if the balance comes back to its start.
    refused = F.col("refused") & F.col("in.balances").isNotNull()
    change = F.when(F.col("pays_interest"), F.col("in.interest")).when(refused, 0).otherwise(F.col("change_cents"))
    money = lambda cents: (cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    return replayed.withColumn("reason", F.when(refused, REASON_OVER_LIMIT).otherwise(F.col("reason"))).select(
        "entry_id", "account_id", "ts", "kind", F.col("reason").isNull().alias("accepted"), "reason",
        money(change).alias("change"), money(F.col("after")).alias("balance"),
    )


def account_summary(replayed: DataFrame) -> DataFrame:
    """Per account: the balance after its last entry and counts of accepted and
    rejected entries."""
    return replayed.groupBy("account_id").agg(
        F.max_by("balance", F.struct("ts", "entry_id")).cast("decimal(38,2)").alias("final_balance"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )


def monthly_statement(replayed: DataFrame) -> DataFrame:
    """Per account and calendar month of the replayed entries: opening and
    closing balance, accepted credits (open, deposit), debits (withdraw) and
    interest, and the number of rejected entries.

    An aggregate per (account, month), so a busy account spreads over its
    months; the closing balance is the balance after the month's last entry.
    """
    kind, ok, change = F.col("kind"), F.col("accepted"), F.col("change")
    monthly = replayed.groupBy("account_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.sum(change).alias("__net"),
        F.sum(F.when(ok & kind.isin(OPEN, DEPOSIT), change).otherwise(0)).alias("credits"),
        F.sum(F.when(ok & (kind == WITHDRAW), -change).otherwise(0)).alias("debits"),
        F.sum(F.when(ok & (kind == INTEREST), change).otherwise(0)).alias("interest"),
        F.count_if(~ok).alias("rejected"),
        F.max_by("balance", F.struct("ts", "entry_id")).alias("closing"),
    )
    return monthly.select(
        "account_id",
        "month",
        (F.col("closing") - F.col("__net")).cast("decimal(38,2)").alias("opening"),
        *[F.col(c).cast("decimal(38,2)").alias(c) for c in ("credits", "debits", "interest", "closing")],
        "rejected",
    )


def overdraft_periods(replayed: DataFrame) -> DataFrame:
    """Every uninterrupted time that an account is below zero: ``entry_id`` and ``start_ts`` of its
    first entry, ``end_ts`` of the entry that ends it (null if none) and the ``lowest_balance``.

    An entry's change tells the balance before it. Periods are put together within each day
    first and over days then, so a busy account is no single task's work.
    """
    below, was_below = F.col("balance") < 0, F.col("balance") - F.col("change") < 0
    here = Window.partitionBy("account_id", "day").orderBy("ts", "entry_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = (
        replayed.where(below | was_below)
        .withColumn("day", F.to_date("ts"))
        .withColumn("started", F.count_if(below & ~was_below).over(here))
        .groupBy("account_id", "day", "started")
        .agg(
            F.min(F.when(below & ~was_below, F.struct("ts", "entry_id"))).alias("start"),
            F.min(F.when(~below, F.col("ts"))).alias("end_ts"),
            F.min(F.when(below, F.col("balance"))).alias("lowest_balance"),
        )
    )
    days = Window.partitionBy("account_id").orderBy("day", "started").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = parts.withColumn("period", F.count("start").over(days)).groupBy("account_id", "period").agg(
        F.min("start").alias("start"), F.min("end_ts").alias("end_ts"), F.min("lowest_balance").alias("lowest_balance")
    )
    return periods.select("start.entry_id", "account_id", F.col("start.ts").alias("start_ts"), "end_ts", "lowest_balance")
