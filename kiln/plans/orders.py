"""Reports that put orders together with shoppers, the catalogue and shopping lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import strings
from kiln.operators.asof import with_next_event
from kiln.plans.retail import latest_order_versions
from kiln.session import new_output_path, stored
from kiln.sources.published import publish, read_published
from kiln.sources.tables import read_table


def product_key(name: str | Column) -> Column:
    """A product name without differences in case and surrounding white space."""
    return F.lower(strings.strip(F.col(name) if isinstance(name, str) else name))


# --- the order table -----------------------------------------------------------------------


def order_facts(purchases: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """The current version of every order with its shopper's city and its catalogue product.

    Orders without a known shopper or product stay, with nulls. Of several products with
    the same name the one with the smallest id counts. The catalogue is small by nature and
    broadcast; the orders of a busy shopper can be split, as both sides of that join are
    plain tables.
    """
    columns = ["order_id", "customer_id", "product", "order_ts", "quantity", "price", "loaded_ts"]
    orders = stored(latest_order_versions(purchases.select(*columns)), "order-versions")
    cities = stored(shoppers.groupBy("customer_id").agg(F.first("city").alias("city")), "shopper-cities")
    catalogue = products.groupBy(product_key("product_name").alias("key")).agg(
        F.min("product_id").alias("product_id"), F.min_by("category", "product_id").alias("category")
    )
    return (
        orders.withColumn("key", product_key("product"))
        .join(F.broadcast(catalogue), "key", "left")
        .join(cities, "customer_id", "left")
        .select(
            "order_id", "customer_id", "city", "product_id", "category", "order_ts", "quantity", "price",
            (F.col("quantity").cast("bigint") * F.col("price")).alias("total_price"),
        )
    )


def order_facts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the order table that reports read, and put it in the place of the earlier one in ``output_dir``."""
    out = output_dir or new_output_path(spark, "order_facts")
    publish(order_facts(*(read_table(spark, tables_dir, t) for t in ("purchases", "shoppers", "products"))), out)
    return read_published(spark, out)


_KEY = r"lower(regexp_replace(regexp_replace({}, '^[\t\n\x0B\f\r\x{{85}}\pZ]+', ''), '[\t\n\x0B\f\r\x{{85}}\pZ]+$', ''))"

ORDER_FACTS_SQL = f"""
WITH v AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_ts DESC) = 1),
c AS (SELECT {_KEY.format('product_name')} AS key, product_id, category FROM products
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY product_id) = 1),
s AS (SELECT DISTINCT customer_id, city FROM shoppers)
SELECT v.order_id, v.customer_id, s.city, c.product_id, c.category, v.order_ts, v.quantity, v.price,
       CAST(v.quantity AS BIGINT) * v.price AS total_price
FROM v LEFT JOIN s ON v.customer_id = s.customer_id LEFT JOIN c ON {_KEY.format('v.product')} = c.key
"""


# --- plans and what was ordered afterwards -------------------------------------------------


def plan_follow_up(lists: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per shopping list: its planned products, how many of them the shopper ordered at or
    after the list was made, and when the first of these orders came."""
    plans = lists.dropDuplicates(["list_id"]).select(
        "list_id", "customer_id", F.col("created_ts").alias("ts"),
        F.explode_outer(F.array_distinct(F.transform(F.array_compact("planned"), product_key))).alias("product"),
    )
    orders = purchases.select("customer_id", product_key("product").alias("product"), F.col("order_ts").alias("ts"))
    return with_next_event(plans, orders, ["customer_id", "product"], "ts", "ordered_ts").groupBy("list_id").agg(
        F.count("product").alias("planned_items"),
        F.count("ordered_ts").alias("ordered_items"),
        F.min("ordered_ts").alias("first_order_ts"),
    )


def plan_follow_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether shoppers order what they planned, for every shopping list."""
    return plan_follow_up(read_table(spark, tables_dir, "shopping_lists"), read_table(spark, tables_dir, "purchases"))


PLAN_FOLLOW_UP_SQL = f"""
WITH l AS (SELECT DISTINCT list_id, customer_id, created_ts, planned FROM shopping_lists),
i AS (SELECT DISTINCT list_id, customer_id, created_ts, {_KEY.format('name')} AS product
      FROM (SELECT *, unnest(planned) AS name FROM l) WHERE name IS NOT NULL),
o AS (SELECT i.list_id, i.product, min(p.order_ts) AS ts
      FROM i LEFT JOIN purchases p
        ON p.customer_id = i.customer_id AND {_KEY.format('p.product')} = i.product AND p.order_ts >= i.created_ts
      GROUP BY i.list_id, i.product)
SELECT l.list_id, COUNT(o.product) AS planned_items, COUNT(o.ts) AS ordered_items, min(o.ts) AS first_order_ts
FROM (SELECT DISTINCT list_id FROM l) l LEFT JOIN o ON l.list_id = o.list_id GROUP BY l.list_id
"""


# --- products planned together -------------------------------------------------------------


def planned_pairs(lists: DataFrame) -> DataFrame:
    """Every pair of names that share a list, on how many lists they do, and how many times
    as often that is as if names were spread over lists by chance (``lift``).

    Pairs are made inside each list's array and summed on each task before the shuffle.
    """
    names = stored(lists.dropDuplicates(["list_id"]).select(
        F.array_sort(F.array_distinct(F.array_compact(F.coalesce("planned", F.array().cast("array<string>"))))).alias("names")
    ), "planned-names")
    pairs = F.flatten(F.transform("names", lambda a, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    counted = names.select(F.inline(pairs)).groupBy("product_a", "product_b").agg(F.count("*").alias("lists"))
    single = names.select(F.explode("names").alias("name")).groupBy("name").agg(F.count("*").alias("n"))
    of = lambda c: single.select(F.col("name").alias(f"product_{c}"), F.col("n").alias(c))
    everything = names.agg(F.count("*").alias("total"))
    return (
        counted.join(of("a"), "product_a").join(of("b"), "product_b").crossJoin(F.broadcast(everything))
        .select("product_a", "product_b", "lists", (F.col("lists") * F.col("total") / (F.col("a") * F.col("b"))).alias("lift"))
    )


def planned_together_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are planned together, over all shopping lists."""
    return planned_pairs(read_table(spark, tables_dir, "shopping_lists"))


PLANNED_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT list_id, planned FROM shopping_lists),
i AS (SELECT DISTINCT list_id, name FROM (SELECT list_id, unnest(planned) AS name FROM l) WHERE name IS NOT NULL),
c AS (SELECT name, COUNT(*) AS n FROM i GROUP BY name),
p AS (SELECT x.name AS product_a, y.name AS product_b, COUNT(*) AS lists
      FROM i x JOIN i y ON x.list_id = y.list_id AND x.name < y.name GROUP BY x.name, y.name)
SELECT product_a, product_b, lists, CAST(lists * (SELECT COUNT(*) FROM l) AS DOUBLE) / (a.n * b.n) AS lift
FROM p JOIN c a ON a.name = product_a JOIN c b ON b.name = product_b
"""


# --- retention -----------------------------------------------------------------------------


def shopper_retention(purchases: DataFrame) -> DataFrame:
    """Of the shoppers who first ordered in a month (the cohort), how many ordered in each month from then on.

    Only the current version of each order counts. A shopper is one row with a list of
    months before anything is counted, however many orders they have.
    """
    orders = latest_order_versions(purchases.select("order_id", "customer_id", "order_ts", "loaded_ts")).where("customer_id IS NOT NULL")
    months = F.array_sort(F.collect_set(F.trunc("order_ts", "month")))
    shoppers = stored(orders.groupBy("customer_id").agg(months.alias("months")).select(F.get("months", F.lit(0)).alias("cohort"), "months"), "order-months")
    active = shoppers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    last = shoppers.agg(F.max(F.element_at("months", -1)).alias("last"))
    every_month = F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    sizes = shoppers.groupBy("cohort").agg(F.count("*").alias("shoppers"))
    active_here = F.coalesce("active", F.lit(0)).cast("bigint")
    return sizes.crossJoin(F.broadcast(last)).select("cohort", "shoppers", every_month).join(active, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "shoppers",
        active_here.alias("active"), (active_here / F.col("shoppers")).alias("share"),
    )


def shopper_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shoppers of each month's newcomers come back, month by month."""
    return shopper_retention(read_table(spark, tables_dir, "purchases"))


SHOPPER_RETENTION_SQL = """
WITH v AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_ts DESC) = 1),
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM v WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS shoppers FROM c GROUP BY cohort),
g AS (SELECT cohort, shoppers, unnest(generate_series(0, CAST(date_diff('month', cohort, (SELECT max(month) FROM m)) AS BIGINT))) AS months_later FROM s),
a AS (SELECT cohort, date_diff('month', cohort, month) AS months_later, COUNT(*) AS active FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY 1, 2)
SELECT g.cohort, CAST(g.months_later AS INTEGER) AS months_later, g.shoppers, COALESCE(a.active, 0) AS active,
       COALESCE(a.active, 0) / CAST(g.shoppers AS DOUBLE) AS share
FROM g LEFT JOIN a ON g.cohort = a.cohort AND g.months_later = a.months_later
"""
