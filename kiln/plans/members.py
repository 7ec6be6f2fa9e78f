"""Book-club membership maintenance: the members table and its change feed.

Changes are applied as set-based plans that return a new snapshot; the jobs
write that snapshot to a new location and never over the table being read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import strings
from kiln.operators import maintenance
from kiln.operators.ledger import running_total
from kiln.session import new_output_path, stored
from kiln.sources.published import publish, read_published
from kiln.sources.tables import SCHEMAS, read_table

UPDATE_EMAIL = "update_email"
DELETE = "delete"


def _members(spark, tables_dir):
    return read_table(spark, tables_dir, "members")


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "member_requests")


def latest_email_changes(requests: DataFrame) -> DataFrame:
    """Per username, the new email of its latest valid ``update_email`` request.

    Exact repeats need no removal: the latest of a set of copies is the same row.
    """
    valid = requests.filter(
        (F.col("action") == UPDATE_EMAIL) & F.col("username").isNotNull() & F.col("new_email").isNotNull()
    )
    return maintenance.latest_change_per_key(valid, "username", "new_email", ["requested_ts", "request_id"])


def update_email_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with email set from their username's latest email change."""
    members = _members(spark, tables_dir)
    changes = latest_email_changes(_requests(spark, tables_dir))
    return maintenance.update_by_key(members, changes, "username", "email", "new_email")


UPDATE_EMAIL_SQL = """
WITH c AS (
  SELECT username, arg_max(new_email, (requested_ts, request_id)) AS new_email
  FROM member_requests
  WHERE action = 'update_email' AND username IS NOT NULL AND new_email IS NOT NULL
  GROUP BY username)
SELECT m.member_id, m.username, CASE WHEN c.username IS NOT NULL THEN c.new_email ELSE m.email END AS email,
       m.full_name, m.age, m.joined_ts
FROM members m LEFT JOIN c ON m.username = c.username
"""


def delete_members_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose username appears in no ``delete`` request."""
    keys = _requests(spark, tables_dir).filter(F.col("action") == DELETE)
    return maintenance.delete_by_key(_members(spark, tables_dir), keys, "username")


DELETE_MEMBERS_SQL = """
SELECT * FROM members m
WHERE NOT EXISTS (SELECT 1 FROM member_requests r WHERE r.action = 'delete' AND r.username = m.username)
"""


def lookup_member_by_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each username requested in the change feed, its member row with the
    smallest member_id; usernames without a member give nothing."""
    return maintenance.first_row_per_key(
        _members(spark, tables_dir), _requests(spark, tables_dir), "username", "member_id"
    )


LOOKUP_MEMBER_SQL = """
SELECT member_id, username, email, full_name, age, joined_ts FROM (
  SELECT m.*, row_number() OVER (PARTITION BY m.username ORDER BY m.member_id) AS rn
  FROM members m
  WHERE m.username IN (SELECT username FROM member_requests WHERE username IS NOT NULL))
WHERE rn = 1
"""


def remove_earliest_requests(requests: DataFrame, usernames: DataFrame, column: str = "username") -> DataFrame:
    """For each listed username, remove only its earliest request row (by
    requested_ts, then request_id); one copy if that row is repeated."""
    return maintenance.delete_first_match(
        requests, usernames, "username", ["requested_ts", "request_id"], keys_column=column
    )


def append_members(members: DataFrame, batch: DataFrame) -> DataFrame:
    """Number a batch of new members after the largest member_id, ordered by
    (joined_ts, username, email) with nulls last."""
    order = [
        F.col("joined_ts").asc_nulls_last(),
        F.col("username").asc_nulls_last(),
        F.col("email").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("age").asc_nulls_last(),
    ]
    return maintenance.append_with_ids(members, batch, "member_id", order)


def append_and_snapshot(spark: SparkSession, members: DataFrame, batch: DataFrame, output_dir: str) -> DataFrame:
    """Append a batch with new ids, write the grown table as a new snapshot under
    ``output_dir``, and return the new rows (read back from the snapshot)."""
    new_rows = append_members(members, batch)
    grown = members.unionByName(new_rows)
    grown.write.mode("errorifexists").parquet(output_dir)
    largest = members.agg(F.coalesce(F.max("member_id"), F.lit(0))).first()[0]
    return spark.read.schema(SCHEMAS["members"]).parquet(output_dir).filter(F.col("member_id") > F.lit(largest))


# --- the change-feed job -------------------------------------------------------------------


def request_rejections(requests: DataFrame) -> DataFrame:
    """Requests that cannot apply, with the reason; requests repeating exactly count once."""
    reason = (
        F.when(F.col("username").isNull(), F.lit("missing_username"))
        .when(~F.coalesce(F.col("action").isin(UPDATE_EMAIL, DELETE), F.lit(False)), F.lit("unknown_action"))
        .when((F.col("action") == UPDATE_EMAIL) & F.col("new_email").isNull(), F.lit("missing_new_email"))
    )
    return requests.withColumn("reason", reason).filter(F.col("reason").isNotNull()).distinct()


def member_request_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests that cannot apply, with the reason."""
    return request_rejections(_requests(spark, tables_dir))


REQUEST_REJECTIONS_SQL = """
SELECT DISTINCT *, CASE WHEN username IS NULL THEN 'missing_username'
               WHEN action IS NULL OR action NOT IN ('update_email', 'delete') THEN 'unknown_action'
               ELSE 'missing_new_email' END AS reason
FROM member_requests
WHERE username IS NULL OR action IS NULL OR action NOT IN ('update_email', 'delete')
   OR (action = 'update_email' AND new_email IS NULL)
"""


def apply_change_feed(members: DataFrame, requests: DataFrame) -> DataFrame:
    """The members snapshot after every valid request, in (requested_ts,
    request_id) order per username.

    A delete removes every row of its username and makes later requests for it
    do nothing; with no delete, the latest email change wins. Both facts are
    per-username aggregates, so the feed is folded with partial aggregation and
    joined to members once; exact repeats and re-runs change nothing.
    """
    valid = requests.filter(
        F.col("username").isNotNull()
        & ((F.col("action") == DELETE) | ((F.col("action") == UPDATE_EMAIL) & F.col("new_email").isNotNull()))
    )
    per_user = valid.groupBy("username").agg(
        F.bool_or(F.col("action") == DELETE).alias("__deleted"),
        F.max_by(
            F.when(F.col("action") == UPDATE_EMAIL, F.col("new_email")),
            F.when(F.col("action") == UPDATE_EMAIL, F.struct("requested_ts", "request_id")),
        ).alias("__email"),
    )
    joined = members.join(per_user, "username", "left")
    kept = joined.filter(~F.coalesce(F.col("__deleted"), F.lit(False)))
    return kept.select(
        *[
            F.coalesce(F.col("__email"), F.col("email")).alias("email") if c == "email" else F.col(c)
            for c in members.columns
        ]
    )


def member_requests_merge(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the change feed to members: write rejected requests with a reason
    and the new snapshot under a fresh folder, and return the snapshot."""
    out = output_dir or new_output_path(spark, "member_requests_merge")
    members = _members(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    request_rejections(requests).write.mode("errorifexists").parquet(f"{out}/rejected")
    apply_change_feed(members, requests).write.mode("errorifexists").parquet(f"{out}/snapshot")
    return spark.read.schema(SCHEMAS["members"]).parquet(f"{out}/snapshot")


MEMBER_REQUESTS_MERGE_SQL = """
WITH v AS (
  SELECT * FROM member_requests
  WHERE username IS NOT NULL
    AND (action = 'delete' OR (action = 'update_email' AND new_email IS NOT NULL))),
d AS (SELECT DISTINCT username FROM v WHERE action = 'delete'),
u AS (SELECT username, arg_max(new_email, (requested_ts, request_id)) AS new_email
      FROM v WHERE action = 'update_email' GROUP BY username)
SELECT m.member_id, m.username, COALESCE(u.new_email, m.email) AS email, m.full_name, m.age, m.joined_ts
FROM members m LEFT JOIN u ON m.username = u.username
WHERE m.username NOT IN (SELECT username FROM d)
"""


# --- emails over time ----------------------------------------------------------------------


def _email_changes(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per username, its numbered changes of email until its first delete, and the time of that delete.

    An update that repeats the email set before it is no change. The email before an update is
    looked up within its day, and for a day's first update among the last ones of earlier days,
    so that a username with very many requests is spread over its days.
    """
    named = requests.where("username IS NOT NULL").select("username", "action", "new_email", "requested_ts", "request_id")
    deletes = stored(
        named.where(F.col("action") == DELETE).groupBy("username").agg(F.min(F.struct("requested_ts", "request_id")).alias("gone")), "deletes"
    )
    updates = (
        named.where((F.col("action") == UPDATE_EMAIL) & F.col("new_email").isNotNull()).distinct().join(deletes, "username", "left")
        .where(F.col("gone").isNull() | (F.struct("requested_ts", "request_id") < F.col("gone")))
        .select("username", F.col("new_email").alias("email"), "requested_ts", "request_id", F.to_date("requested_ts").alias("day"))
    )
    order = ["requested_ts", "request_id"]
    days = updates.groupBy("username", "day").agg(F.max_by("email", F.struct(*order)).alias("last"))
    earlier = days.select("username", "day", F.lag("last").over(Window.partitionBy("username").orderBy("day")).alias("earlier"))
    within = F.lag("email").over(Window.partitionBy("username", "day").orderBy(*order))
    changed = (
        updates.withColumn("before", within).join(earlier, ["username", "day"])
        .where(~F.coalesce("before", "earlier").eqNullSafe(F.col("email")))
    )
    numbered = running_total(changed, ["username"], order, F.lit(1), "requested_ts", "no", "day")
    return (
        stored(numbered.select("username", "no", "email", F.col("requested_ts").alias("since")), "email-changes"),
        deletes.select("username", F.col("gone.requested_ts").alias("gone")),
    )


def email_history(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Every email of each member and when it held: the stored one first, then one row for each change.

    Changes belong to usernames, and a member's first one is none if it sets the stored email.
    ``valid_to`` is the time of the next change or of the delete, and null while the email holds.
    """
    changes, deletes = _email_changes(requests)
    first = changes.where("no = 1").select("username", F.col("email").alias("first_email"))
    people = members.select("member_id", "username", "email").join(first, "username", "left").join(deletes, "username", "left").select(
        "member_id", "username", F.col("email").alias("stored_email"), "gone",
        F.when(F.col("first_email") == F.col("email"), 1).otherwise(0).alias("skipped"),
    )
    initial = people.select(
        "member_id", "username", "gone", F.lit(1).cast("bigint").alias("version"), F.col("stored_email").alias("email"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), (F.col("skipped") + 1).cast("bigint").alias("no"),
    )
    later = people.join(changes, "username").where("no > skipped").select(
        "member_id", "username", "gone", (F.col("no") + 1 - F.col("skipped")).alias("version"), "email",
        F.col("since").alias("valid_from"), (F.col("no") + 1).alias("no"),
    )
    return initial.unionByName(later).join(changes.select("username", "no", "since"), ["username", "no"], "left").select(
        "member_id", "version", "email", "valid_from", F.coalesce("since", "gone").alias("valid_to")
    )


def member_email_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the history of all members' emails, which the change feed would overwrite, and return it."""
    out = output_dir or new_output_path(spark, "member_email_history")
    publish(email_history(_members(spark, tables_dir), _requests(spark, tables_dir)), out)
    return read_published(spark, out)


MEMBER_EMAIL_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM member_requests
           WHERE username IS NOT NULL AND (action = 'delete' OR (action = 'update_email' AND new_email IS NOT NULL))),
d AS (SELECT username, requested_ts AS gone, request_id FROM v WHERE action = 'delete'
      QUALIFY row_number() OVER (PARTITION BY username ORDER BY requested_ts, request_id) = 1),
e AS (SELECT member_id, username, email, NULL AS ts, NULL AS id FROM members
      UNION ALL
      SELECT m.member_id, m.username, v.new_email, v.requested_ts, v.request_id
      FROM members m JOIN v ON m.username = v.username LEFT JOIN d ON d.username = v.username
      WHERE v.action = 'update_email'
        AND (d.gone IS NULL OR v.requested_ts < d.gone OR (v.requested_ts = d.gone AND v.request_id < d.request_id))),
c AS (SELECT * FROM e QUALIFY ts IS NULL OR email IS DISTINCT FROM lag(email) OVER (PARTITION BY member_id ORDER BY ts NULLS FIRST, id))
SELECT c.member_id, row_number() OVER w AS version, c.email, c.ts AS valid_from, COALESCE(lead(c.ts) OVER w, d.gone) AS valid_to
FROM c LEFT JOIN d ON c.username = d.username WINDOW w AS (PARTITION BY c.member_id ORDER BY c.ts NULLS FIRST, c.id)
"""


# --- typed table ---------------------------------------------------------------------------

CLIENTS_DDL = "id BIGINT, nome VARCHAR(50), idade INT"


def load_typed_table(
    spark: SparkSession, rows: DataFrame, table_name: str, location: str, ddl: str = CLIENTS_DDL, replace: bool = False
) -> DataFrame:
    """Create catalog table ``table_name`` with the declared column types at
    ``location`` and insert ``rows`` by position. Spark enforces the declared
    lengths on insert, so an over-long text fails the load instead of being cut.
    Creating a table that already exists is an error. With ``replace`` an external
    table of that name is taken out of the catalog first, which leaves its files in
    place; a managed table, whose files would go with it, is never dropped.
    """
    if replace and spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType == "MANAGED":
            raise ValueError(f"{table_name} is a managed table; drop it yourself if its data may go")
        spark.sql(f"DROP TABLE {table_name}")
    spark.sql(f"CREATE TABLE {table_name} ({ddl}) USING parquet LOCATION '{location}'")
    rows.write.insertInto(table_name)
    return spark.table(table_name)


def create_typed_table(
    spark: SparkSession, tables_dir: str, table_name: str | None = None, location: str | None = None, replace: bool = False
) -> DataFrame:
    """Create a table ``(id BIGINT, nome VARCHAR(50), idade INT)`` in the catalog and
    load every member into it (member_id, full_name, age). Without a name it gets a new
    one beginning with ``clients_``."""
    rows = _members(spark, tables_dir).select(
        F.col("member_id").alias("id"), F.col("full_name").alias("nome"), F.col("age").alias("idade")
    )
    table_name = table_name or f"clients_{uuid.uuid4().hex}"
    return load_typed_table(spark, rows, table_name, location or new_output_path(spark, table_name), replace=replace)


TYPED_TABLE_SQL = "SELECT member_id AS id, full_name AS nome, age AS idade FROM members"


# --- book catalogue ------------------------------------------------------------------------


def book_catalogue(books: DataFrame) -> DataFrame:
    """One record per ISBN, hyphens aside: the earliest copy's title and author, the number
    of copies, and of different titles (case and surrounding white space aside) among them."""
    first = F.min_by(F.struct("title", "author"), F.struct("added_ts", "book_id"))
    merged = books.where("isbn IS NOT NULL").groupBy(F.regexp_replace("isbn", "-", "").alias("isbn")).agg(
        first.alias("first"), F.count("*").alias("copies"), F.count_distinct(F.lower(strings.strip(F.col("title")))).alias("titles")
    )
    return merged.select("isbn", "first.title", "first.author", "copies", "titles")


def book_catalogue_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the copies members added into a catalogue, publish it and return it.

    More than one title for an ISBN shows that its copies disagree."""
    out = output_dir or new_output_path(spark, "book_catalogue")
    publish(book_catalogue(read_table(spark, tables_dir, "books")), out)
    return read_published(spark, out)


BOOK_CATALOGUE_SQL = r"""
WITH b AS (SELECT *, replace(isbn, '-', '') AS code,
                  lower(regexp_replace(regexp_replace(title, '^[\t\n\x0B\f\r\x{85}\pZ]+', ''), '[\t\n\x0B\f\r\x{85}\pZ]+$', '')) AS plain
           FROM books WHERE isbn IS NOT NULL),
f AS (SELECT code, title, author FROM b QUALIFY row_number() OVER (PARTITION BY code ORDER BY added_ts, book_id) = 1)
SELECT f.code AS isbn, f.title, f.author, COUNT(*) AS copies, COUNT(DISTINCT b.plain) AS titles
FROM b JOIN f ON b.code = f.code GROUP BY f.code, f.title, f.author
"""
