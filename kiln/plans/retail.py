"""Queries over the shop tables: shoppers, products and purchases.

Each query takes ``(spark, tables_dir)`` and returns a DataFrame. Where a
query's answer can be written as plain SQL over the tables, the SQL sits next
to it as a constant; the test suite runs that SQL in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import conditional, dates, numeric, strings
from kiln.operators import cleaning, relational
from kiln.sources.tables import read_table, table_profile as describe_table
from kiln.session import new_output_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- the flagship: spend per shopper --------------------------------------------------------


def spend_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: total quantity and total spend (quantity * price).

    Purchases are aggregated per customer before the join, so the join sees one
    row per customer and a shopper with a large share of all purchases is
    combined map-side instead of being shuffled row by row. Repeated shopper
    rows are copies and count once.
    """
    purchases = _t(spark, tables_dir, "purchases").filter(F.col("customer_id").isNotNull())
    totals = purchases.groupBy("customer_id").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("quantity").cast("bigint") * F.col("price").cast("bigint")).cast("bigint").alias("total_spend"),
    )
    shoppers = _t(spark, tables_dir, "shoppers").select("customer_id", "customer_name").dropDuplicates(["customer_id"])
    return totals.join(shoppers, "customer_id", "inner").select(
        "customer_id", "customer_name", "total_quantity", "total_spend"
    )


SPEND_PER_SHOPPER_SQL = """
SELECT p.customer_id, s.customer_name,
       CAST(SUM(p.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(CAST(p.quantity AS BIGINT) * p.price) AS BIGINT) AS total_spend
FROM purchases p
JOIN (SELECT DISTINCT customer_id, customer_name FROM shoppers) s ON p.customer_id = s.customer_id
GROUP BY p.customer_id, s.customer_name
"""


# --- projections and derived columns -------------------------------------------------------


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases narrowed to order_id, product, quantity, in that order."""
    return relational.select_columns(_t(spark, tables_dir, "purchases"), ["order_id", "product", "quantity"])


SELECT_COLUMNS_SQL = "SELECT order_id, product, quantity FROM purchases"


def rename_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with customer_name renamed to name."""
    return relational.rename_column(_t(spark, tables_dir, "shoppers"), "customer_name", "name")


RENAME_COLUMN_SQL = (
    "SELECT customer_id, customer_name AS name, age, city, email, signup_ts, balance_cents FROM shoppers"
)


def derive_line_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with total_price = quantity * price as an exact integer."""
    p = _t(spark, tables_dir, "purchases")
    return relational.derive_column(
        p.select("order_id", "quantity", "price"),
        "total_price",
        F.col("quantity").cast("bigint") * F.col("price").cast("bigint"),
    )


LINE_TOTAL_SQL = "SELECT order_id, quantity, price, CAST(quantity AS BIGINT) * price AS total_price FROM purchases"


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and positions of purchases with its row and column counts."""
    return describe_table(_t(spark, tables_dir, "purchases"))


# --- filters -------------------------------------------------------------------------------


def filter_age_over(spark: SparkSession, tables_dir: str, threshold: int = 30) -> DataFrame:
    """Shoppers older than ``threshold``; null ages dropped."""
    return relational.filter_greater(_t(spark, tables_dir, "shoppers"), "age", threshold)


SHOPPERS_OVER_30_SQL = "SELECT * FROM shoppers WHERE age > 30"


def age_filter_query(spark: SparkSession, tables_dir: str, min_age: int = 23) -> DataFrame:
    """SQL with a bound parameter: shoppers older than ``min_age``.

    The value is bound through ``args``, never pasted into the SQL text.
    """
    return spark.sql(
        "SELECT customer_id, customer_name, age FROM {shoppers} WHERE age > :min_age",
        args={"min_age": min_age},
        shoppers=_t(spark, tables_dir, "shoppers"),
    )


SHOPPERS_OVER_23_SQL = "SELECT customer_id, customer_name, age FROM shoppers WHERE age > 23"


def filter_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced at 180 or more, or below 100."""
    p = _t(spark, tables_dir, "products").select("product_id", "product_name", "category", "price")
    return relational.filter_outside_band(p, "price", 180, 100)


PRICE_BANDS_SQL = (
    "SELECT product_id, product_name, category, price FROM products WHERE price >= 180 OR price < 100"
)


def filter_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced from 100 up to but not including 400."""
    p = _t(spark, tables_dir, "products").select("product_id", "product_name", "category", "price")
    return relational.filter_half_open(p, "price", 100, 400)


PRICE_RANGE_SQL = (
    "SELECT product_id, product_name, category, price FROM products WHERE price >= 100 AND price < 400"
)


def filter_even_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose quantity is even (0 and negative evens too)."""
    p = _t(spark, tables_dir, "purchases").select("order_id", "quantity")
    return relational.filter_modulo(p, "quantity", 2, 0)


EVEN_QUANTITY_SQL = "SELECT order_id, quantity FROM purchases WHERE quantity % 2 = 0"


def classify_quantity_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each quantity by the first matching rule; null when none matches."""
    q = F.col("quantity")
    even = q % 2 == 0
    rules = [
        (q % 2 != 0, "Weird"),
        (even & (q >= 2) & (q <= 5), "Not Weird"),
        (even & (q >= 6) & (q <= 20), "Weird"),
        (even & (q > 20), "Not Weird"),
    ]
    return _t(spark, tables_dir, "purchases").select("order_id", "quantity", conditional.first_match(rules).alias("label"))


QUANTITY_RULE_SQL = """
SELECT order_id, quantity,
       CASE WHEN quantity % 2 <> 0 THEN 'Weird'
            WHEN quantity BETWEEN 2 AND 5 THEN 'Not Weird'
            WHEN quantity BETWEEN 6 AND 20 THEN 'Weird'
            WHEN quantity > 20 THEN 'Not Weird' END AS label
FROM purchases
"""

# Channel lookup: sales channel to channel group.
CHANNEL_GROUPS = {"web": "online", "app": "online", "store": "offline", "phone": "offline"}


def map_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recode channel through the channel-group lookup, default 'other'."""
    p = _t(spark, tables_dir, "purchases")
    return p.select("order_id", "channel", conditional.recode(F.col("channel"), CHANNEL_GROUPS, "other").alias("channel_group"))


CHANNEL_GROUP_SQL = """
SELECT order_id, channel,
       CASE WHEN channel IS NULL THEN NULL
            WHEN channel IN ('web', 'app') THEN 'online'
            WHEN channel IN ('store', 'phone') THEN 'offline'
            ELSE 'other' END AS channel_group
FROM purchases
"""

def purchase_rules():
    """Value rules for purchases, in reporting order: (name, broken-when)."""
    return [
        ("quantity_negative", F.col("quantity") < 0),
        ("price_negative", F.col("price") < 0),
        ("price_above_max", F.col("price") > 1000),
        ("quantity_missing", F.col("quantity").isNull()),
        ("price_missing", F.col("price").isNull()),
    ]


def check_purchases(purchases: DataFrame) -> DataFrame:
    """order_id, quantity, price, valid, failed for every purchase row."""
    checked = cleaning.validate(purchases.select("order_id", "quantity", "price"), purchase_rules())
    return checked.select("order_id", "quantity", "price", "valid", "failed")


def validate_purchases(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Check purchases against the value rules, write valid and rejected rows to
    separate outputs, and return both read back."""
    out = output_dir or new_output_path(spark, "validate_purchases")
    checked = check_purchases(_t(spark, tables_dir, "purchases"))
    checked.write.mode("errorifexists").partitionBy("valid").parquet(out)
    schema = "order_id BIGINT, quantity INT, price INT, failed ARRAY<STRING>, valid BOOLEAN"
    back = spark.read.schema(schema).parquet(out)
    return back.select("order_id", "quantity", "price", "valid", "failed")


# --- cleaning ------------------------------------------------------------------------------


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with rows equal in every column kept once."""
    return cleaning.drop_duplicates(_t(spark, tables_dir, "purchases"))


DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

# Per-column fill values for shoppers.
SHOPPER_FILLS = {"age": 0, "city": "unknown", "balance_cents": 0}


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers with null age, city and balance replaced by constants."""
    return cleaning.fill_nulls(_t(spark, tables_dir, "shoppers"), SHOPPER_FILLS)


FILLED_SHOPPERS_SQL = """
SELECT customer_id, customer_name, COALESCE(age, 0) AS age, COALESCE(city, 'unknown') AS city, email,
       signup_ts, COALESCE(balance_cents, 0) AS balance_cents
FROM shoppers
"""


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers rows without a null in any column."""
    return cleaning.drop_nulls(_t(spark, tables_dir, "shoppers"))


COMPLETE_SHOPPERS_SQL = """
SELECT * FROM shoppers
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND age IS NOT NULL AND city IS NOT NULL
  AND email IS NOT NULL AND signup_ts IS NOT NULL AND balance_cents IS NOT NULL
"""


# --- joins ---------------------------------------------------------------------------------


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers paired with their purchases on customer_id (which appears once).

    A shopper holding a large share of purchases makes one join key hot; AQE's
    skew-join handling splits that partition on the purchases side.
    """
    s = _t(spark, tables_dir, "shoppers").select("customer_id", "customer_name")
    p = _t(spark, tables_dir, "purchases").select("customer_id", "order_id", "quantity")
    return relational.join_on_key(s, p, "customer_id", "inner").select(
        "customer_id", "customer_name", "order_id", "quantity"
    )


JOIN_INNER_SQL = """
SELECT s.customer_id, s.customer_name, p.order_id, p.quantity
FROM shoppers s JOIN purchases p ON s.customer_id = p.customer_id
"""


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with its catalogue row by product name (list price renamed).

    The catalogue never grows past 20,000 rows, so it is broadcast.
    """
    p = _t(spark, tables_dir, "purchases").select("order_id", "product", "price")
    c = F.broadcast(_t(spark, tables_dir, "products").select("product_id", "product_name", "category", "price"))
    return relational.join_on_columns(p, c, "product", "product_name", "left", renames={"price": "list_price"}).select(
        "order_id", "product", "price", "product_id", "product_name", "category", "list_price"
    )


JOIN_LEFT_SQL = """
SELECT p.order_id, p.product, p.price, c.product_id, c.product_name, c.category, c.price AS list_price
FROM purchases p LEFT JOIN products c ON p.product = c.product_name
"""


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone purchases attached to every shopper; shoppers without one kept.

    Spark splits the rows of a busy shopper in an inner join but not in a right join,
    so shoppers without a phone purchase are added from a join of their own.
    """
    p = _t(spark, tables_dir, "purchases").filter(F.col("channel") == "phone").select("customer_id", "order_id", "quantity")
    s = _t(spark, tables_dir, "shoppers").select("customer_id", "customer_name")
    unmatched = s.join(p.select("customer_id").distinct(), "customer_id", "left_anti")
    return p.join(s, "customer_id").unionByName(unmatched, allowMissingColumns=True)


JOIN_RIGHT_SQL = """
SELECT s.customer_id, p.order_id, p.quantity, s.customer_name
FROM (SELECT * FROM purchases WHERE channel = 'phone') p
RIGHT JOIN shoppers s ON p.customer_id = s.customer_id
"""


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book products full-outer-joined with phone purchases by product name.

    Every purchase looks its product up in the catalogue, which never grows past 20,000
    rows and is broadcast; books that no purchase names are added. No popular product or
    missing name gathers in one task, as it would in a full join.
    """
    c = _t(spark, tables_dir, "products").filter(F.col("category") == "Books").select("product_id", "product_name")
    p = _t(spark, tables_dir, "purchases").filter(F.col("channel") == "phone").select("order_id", "product")
    named = p.select("product").distinct()
    looked_up = p.join(F.broadcast(c), F.col("product") == F.col("product_name"), "left")
    unmatched = c.join(named, F.col("product_name") == F.col("product"), "left_anti")
    columns = ["product_id", "product_name", "order_id", "product"]
    return looked_up.select(columns).unionByName(unmatched, allowMissingColumns=True)


JOIN_FULL_SQL = """
SELECT c.product_id, c.product_name, p.order_id, p.product
FROM (SELECT * FROM products WHERE category = 'Books') c
FULL OUTER JOIN (SELECT * FROM purchases WHERE channel = 'phone') p ON c.product_name = p.product
"""


def join_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue product with every distinct sales channel.

    The catalogue has a fixed upper size and is broadcast; the distinct
    channels are computed with a partial aggregate and stream past it.
    """
    channels = _t(spark, tables_dir, "purchases").select("channel").filter(F.col("channel").isNotNull()).distinct()
    products = _t(spark, tables_dir, "products").select("product_id")
    return relational.cross_join_small(channels, products).select("product_id", "channel")


JOIN_CROSS_SQL = """
SELECT p.product_id, c.channel
FROM products p CROSS JOIN (SELECT DISTINCT channel FROM purchases WHERE channel IS NOT NULL) c
"""


def except_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose product names no catalogue product, repeats kept."""
    p = _t(spark, tables_dir, "purchases").select("order_id", "product")
    c = _t(spark, tables_dir, "products")
    return relational.anti_join_values(p, "product", c, "product_name", broadcast_other=True)


EXCEPT_CATALOGUE_SQL = """
SELECT order_id, product FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM products c WHERE c.product_name = p.product)
"""


def union_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopper and member contacts in one name/email list, duplicates kept."""
    s = _t(spark, tables_dir, "shoppers").select(
        F.lit("shopper").alias("source"), F.col("customer_name").alias("name"), "email"
    )
    m = _t(spark, tables_dir, "members").select(
        F.lit("member").alias("source"), F.col("full_name").alias("name"), "email"
    )
    return relational.union_all([s, m])


UNION_CONTACTS_SQL = """
SELECT 'shopper' AS source, customer_name AS name, email FROM shoppers
UNION ALL
SELECT 'member' AS source, full_name AS name, email FROM members
"""


# --- aggregates ----------------------------------------------------------------------------


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of purchases rows."""
    return relational.count_rows(_t(spark, tables_dir, "purchases"))


COUNT_ROWS_SQL = "SELECT COUNT(*) AS row_count FROM purchases"


def count_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of observations whose col1 is neither null nor NaN."""
    return relational.count_present(_t(spark, tables_dir, "observations"), "col1")


COUNT_COLUMN_SQL = "SELECT COUNT(*) AS non_missing FROM observations WHERE col1 IS NOT NULL AND NOT isnan(col1)"


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers per age value."""
    return relational.group_count(_t(spark, tables_dir, "shoppers"), "age")


GROUP_COUNT_SQL = "SELECT age, COUNT(*) AS n FROM shoppers GROUP BY age"


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity summed per product name, as sum_quantity."""
    p = _t(spark, tables_dir, "purchases")
    return relational.group_sum(p, "product", "quantity").withColumn("sum_quantity", F.col("sum_quantity").cast("bigint"))


GROUP_SUM_SQL = "SELECT product, CAST(SUM(quantity) AS BIGINT) AS sum_quantity FROM purchases GROUP BY product"


def group_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean catalogue price per category, as avg_price."""
    return relational.group_avg(_t(spark, tables_dir, "products"), "category", "price")


GROUP_AVG_SQL = "SELECT category, AVG(price) AS avg_price FROM products GROUP BY category"


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean purchase quantity; no quantity at all fails the job."""
    return relational.global_mean_strict(_t(spark, tables_dir, "purchases"), "quantity", "mean_quantity")


GLOBAL_MEAN_SQL = "SELECT AVG(quantity) AS mean_quantity FROM purchases"


def sum_of_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of squared quantities as DECIMAL(38,0)."""
    return relational.exact_sum_of_squares(_t(spark, tables_dir, "purchases"), "quantity")


SUM_OF_SQUARES_SQL = (
    "SELECT CAST(SUM(CAST(quantity AS DECIMAL(38,0)) * quantity) AS DECIMAL(38,0)) AS total FROM purchases"
)


def max_frequency_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of all product names tied for the highest frequency."""
    return relational.max_frequency_total(_t(spark, tables_dir, "purchases"), "product")


MAX_FREQUENCY_TOTAL_SQL = """
WITH f AS (SELECT product, COUNT(*) AS n FROM purchases WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(SUM(n) AS BIGINT) AS total FROM f WHERE n = (SELECT MAX(n) FROM f)
"""


# --- sorting and sets ----------------------------------------------------------------------


def _age_order():
    return [F.col("age").desc_nulls_last(), F.col("customer_id").asc()]


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers sorted by age descending (nulls last), ties by customer_id,
    numbered from 1 by a distributed global numbering."""
    s = _t(spark, tables_dir, "shoppers").select("customer_id", "age")
    return relational.sort_with_positions(s, _age_order()).select("position", "customer_id", "age")


SORTED_SHOPPERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY age DESC NULLS LAST, customer_id) AS position, customer_id, age
FROM shoppers
"""


def oldest_shoppers_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` shoppers by age descending, ties by customer_id."""
    s = _t(spark, tables_dir, "shoppers").select("customer_id", "age")
    return relational.top_k(s, _age_order(), k).select("position", "customer_id", "age")


OLDEST_SHOPPERS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY age DESC NULLS LAST, customer_id) AS position, customer_id, age
FROM shoppers ORDER BY position LIMIT 10
"""


def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct city values, compared exactly."""
    return relational.distinct_values(_t(spark, tables_dir, "shoppers"), "city")


DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM shoppers"


# --- scalar column jobs --------------------------------------------------------------------


def clock_arithmetic(spark: SparkSession, tables_dir: str, duration: str = "01:15:00") -> DataFrame:
    """Order time of day plus a duration, printed HH:MM:SS without wrapping."""
    total = dates.seconds_of_day(F.col("order_ts")) + F.lit(dates.parse_duration(duration))
    return _t(spark, tables_dir, "purchases").select(
        "order_id", total.cast("bigint").alias("seconds"), dates.clock_text(total).alias("clock")
    )


CLOCK_SQL = """
WITH t AS (
  SELECT order_id,
         CAST(hour(order_ts) * 3600 + minute(order_ts) * 60 + second(order_ts) + 4500 AS BIGINT) AS seconds
  FROM purchases)
SELECT order_id, seconds,
       lpad(CAST(seconds // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((seconds % 3600) // 60 AS VARCHAR), 2, '0')
       || ':' || lpad(CAST(seconds % 60 AS VARCHAR), 2, '0') AS clock
FROM t
"""


def price_adjust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price after each purchase's percentage discount, exact to the cent."""
    return _t(spark, tables_dir, "purchases").select(
        "order_id", "price", "discount_pct", numeric.percent_off(F.col("price"), F.col("discount_pct")).alias("net_price")
    )


PRICE_ADJUST_SQL = """
SELECT order_id, price, discount_pct,
       CAST(CAST(price AS DECIMAL(20,0)) * (100 - discount_pct) / 100 AS DECIMAL(18,2)) AS net_price
FROM purchases
"""


def floor_divmod(spark: SparkSession, tables_dir: str, divisor: int = 100) -> DataFrame:
    """Shopper balances split into floor quotient and remainder by ``divisor``."""
    q, r = numeric.floor_divmod(F.col("balance_cents"), divisor)
    return _t(spark, tables_dir, "shoppers").select("customer_id", "balance_cents", q.alias("q"), r.alias("r"))


FLOOR_DIVMOD_SQL = """
SELECT customer_id, balance_cents,
       CAST(floor(balance_cents / 100.0) AS BIGINT) AS q,
       balance_cents - CAST(floor(balance_cents / 100.0) AS BIGINT) * 100 AS r
FROM shoppers
"""


def format_records(spark: SparkSession, tables_dir: str, width: int = 30) -> DataFrame:
    """Shoppers rendered as text, and names aligned in a fixed width."""
    name = F.col("customer_name")
    line = F.concat(
        F.coalesce(name, F.lit("")),
        F.lit(", "),
        F.coalesce(F.col("age").cast("string"), F.lit("")),
        F.lit(", "),
        F.coalesce(F.col("city"), F.lit("")),
    )
    return _t(spark, tables_dir, "shoppers").select(
        "customer_id",
        line.alias("line"),
        strings.pad_left_aligned(name, width).alias("left"),
        strings.pad_centred(name, width).alias("centred"),
        strings.pad_right_aligned(name, width).alias("right"),
        F.repeat(F.lit("-"), F.length(name)).alias("rule"),
    )


FORMAT_RECORDS_SQL = """
SELECT customer_id,
       COALESCE(customer_name, '') || ', ' || COALESCE(CAST(age AS VARCHAR), '') || ', ' || COALESCE(city, '') AS line,
       customer_name || repeat(' ', greatest(0, 30 - length(customer_name))) AS "left",
       repeat(' ', greatest(0, 30 - length(customer_name)) // 2) || customer_name
         || repeat(' ', greatest(0, 30 - length(customer_name)) - greatest(0, 30 - length(customer_name)) // 2) AS centred,
       repeat(' ', greatest(0, 30 - length(customer_name))) || customer_name AS "right",
       repeat('-', length(customer_name)) AS rule
FROM shoppers
"""


def split_name_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopper names parsed into exactly two fields, flagged when not two."""
    fields, ok = strings.split_exact(F.col("customer_name"), 2)
    return _t(spark, tables_dir, "shoppers").select(
        "customer_id", F.get(fields, 0).alias("first"), F.get(fields, 1).alias("last"), ok.alias("ok")
    )


def replace_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names with each single space replaced by a hyphen."""
    return _t(spark, tables_dir, "products").select(
        "product_id", strings.replace_char(F.col("product_name"), " ", "-").alias("slug")
    )


SLUG_SQL = "SELECT product_id, replace(product_name, ' ', '-') AS slug FROM products"


# --- latest-version reporting --------------------------------------------------------------


def latest_order_versions(purchases: DataFrame) -> DataFrame:
    """One row per order_id: its version with the greatest loaded_ts. Versions
    are told apart by loaded_ts: rows sharing an order_id and a loaded_ts are
    copies of one version. A partial + final aggregate per order."""
    latest = purchases.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in purchases.columns if c != "order_id"]), "loaded_ts").alias("v")
    )
    return latest.select("order_id", "v.*")


def daily_channel_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sales channel (exact value, null kept as a group) and order day:
    orders, quantity and spend over the latest version of each order."""
    purchases = _t(spark, tables_dir, "purchases").select("order_id", "channel", "order_ts", "quantity", "price", "loaded_ts")
    latest = latest_order_versions(purchases)
    return latest.groupBy("channel", F.to_date("order_ts").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(F.col("quantity").cast("bigint") * F.col("price")).cast("bigint").alias("total_spend"),
    )


DAILY_CHANNEL_SPEND_SQL = """
WITH latest AS (
  SELECT order_id, arg_max(channel, loaded_ts) AS channel, arg_max(order_ts, loaded_ts) AS order_ts,
         arg_max(quantity, loaded_ts) AS quantity, arg_max(price, loaded_ts) AS price
  FROM purchases GROUP BY order_id)
SELECT channel, CAST(order_ts AS DATE) AS order_day, COUNT(*) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(CAST(quantity AS BIGINT) * price) AS BIGINT) AS total_spend
FROM latest GROUP BY channel, CAST(order_ts AS DATE)
"""
