"""Which shoppers will order again: a model that learns from the past and is tested on the latest days."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.ml import tracking
from kiln.session import new_output_path
from kiln.sources.tables import read_table

DAYS = 90
HISTORY = ["orders", "recent_orders", "days_since_last", "days_since_first", "spend"]


def shopper_history(purchases: DataFrame, until: Column, days: int = DAYS) -> DataFrame:
    """What was known at ``until`` about each shopper: one row with the numbers in ``HISTORY``.

    Only rows ordered and loaded before ``until`` count, of each order the version loaded last.
    """
    known = purchases.where((F.col("order_ts") < until) & (F.col("loaded_ts") < until) & F.col("customer_id").isNotNull())
    orders = known.groupBy("customer_id", "order_id").agg(F.max(F.struct("loaded_ts", "order_ts", "quantity", "price")).alias("v"))
    spend = F.greatest(F.col("v.quantity").cast("double") * F.col("v.price"), F.lit(0.0))
    return orders.groupBy("customer_id").agg(
        F.count("*").cast("double").alias("orders"),
        F.count_if(F.col("v.order_ts") >= until - F.expr(f"INTERVAL {days} DAYS")).cast("double").alias("recent_orders"),
        F.datediff(until, F.max("v.order_ts")).cast("double").alias("days_since_last"),
        F.datediff(until, F.min("v.order_ts")).cast("double").alias("days_since_first"),
        F.coalesce(F.sum(spend), F.lit(0.0)).alias("spend"),
    )


def with_return_label(history: DataFrame, purchases: DataFrame, since: Column) -> DataFrame:
    """Add ``label``: 1 for shoppers with an order at or after ``since``, else 0."""
    back = purchases.where(F.col("order_ts") >= since).select("customer_id").distinct().withColumn("label", F.lit(1))
    return history.join(back, "customer_id", "left").fillna(0, ["label"])


def return_pipeline() -> Pipeline:
    """Logarithms of a shopper's history and a logistic regression, to be fitted and saved as one."""
    logs = ", ".join(f"ln(1 + {c}) AS ln_{c}" for c in HISTORY)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs}, orders / (30 + days_since_first) AS pace FROM __THIS__"),
        VectorAssembler(inputCols=[*(f"ln_{c}" for c in HISTORY), "pace"], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=100),
    ])


def shopper_return_model_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None, days: int = DAYS) -> DataFrame:
    """Predict for each shopper whether they order again within ``days`` days, and test that on the latest ones.

    The model learns from the same number of days before, by what was loaded until the test
    begins. One shopper of each outcome without any history is added to what it learns from, so
    that there is a model even where all shoppers came back or none could. Saves the model with
    its feature steps, records the area under the ROC curve, writes the scored shoppers and
    returns them.
    """
    out = output_dir or new_output_path(spark, "shopper_return")
    purchases = read_table(spark, tables_dir, "purchases").select("customer_id", "order_id", "order_ts", "loaded_ts", "quantity", "price")
    latest = purchases.agg(F.max("order_ts").cast("string")).first()[0]
    begins = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    before = begins - F.expr(f"INTERVAL {days} DAYS")

    loaded = purchases.where((F.col("loaded_ts") < begins) & (F.col("order_ts") < begins))
    past = with_return_label(shopper_history(loaded, before, days), loaded, before).select(*HISTORY, "label")
    prior = spark.createDataFrame([(*[0.0] * len(HISTORY), label) for label in (0, 1)], past.schema)
    model = return_pipeline().fit(past.unionByName(prior))
    tracking.save_model(model, f"{out}/model")

    now = with_return_label(shopper_history(purchases, begins, days), purchases, begins)
    # Sums of doubles depend on the order of tasks in their last digits; rounding keeps runs alike.
    probability = F.round(vector_to_array("probability")[1], 9)
    scored = model.transform(now).select("customer_id", "label", probability.alias("probability"))
    scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).write.parquet(f"{out}/scored")
    back = spark.read.parquet(f"{out}/scored")
    if back.select("label").distinct().count() == 2:
        area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(back)
    else:
        area = None  # not defined where all shoppers have the same outcome
    metrics = spark.createDataFrame([("area_under_roc", area)], "metric STRING, value DOUBLE")
    tracking.log_metrics(metrics, "shopper_return", f"{out}/runs")
    return back
