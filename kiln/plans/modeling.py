"""Modelling queries over measurements, observations and patients: labels,
imputation, encoding, scaling, splits, fitted classifiers and their metrics.

Statistics are fitted with distributed aggregates and only the fitted numbers
reach the driver; scoring is a projection (or a ``pyspark.ml`` transform) over
the whole table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import dates, numeric
from kiln.ml import evaluation, models, splits, stages, tracking
from kiln.session import new_output_path
from kiln.sources.tables import read_table

FEATURES = ["feature1", "feature2", "feature3"]

# Fixed logistic model used for batch scoring: weights of feature1..3 and intercept.
GIVEN_WEIGHTS = [1.0, -0.5, 0.1]
GIVEN_INTERCEPT = -2.0


def _measurements(spark, tables_dir):
    return read_table(spark, tables_dir, "measurements")


def _observations(spark, tables_dir):
    return read_table(spark, tables_dir, "observations")


# --- labels and imputation -----------------------------------------------------------------


def positive_label(target) -> "F.Column":
    """1 only when the target is exactly 'positive'; anything else, null too, 0."""
    return F.when(target == "positive", 1).otherwise(0)


def binarize_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation targets as 0/1 labels."""
    return _observations(spark, tables_dir).select("obs_id", positive_label(F.col("target")).alias("label"))


BINARIZE_LABEL_SQL = "SELECT obs_id, CASE WHEN target = 'positive' THEN 1 ELSE 0 END AS label FROM observations"


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """col1 with null and NaN replaced by the exact median of the other values."""
    obs = _observations(spark, tables_dir)
    model = stages.MedianImputer(inputCols=["col1"], outputCols=["col1_filled"]).fit(obs)
    return model.transform(obs).select("obs_id", "col1_filled")


IMPUTE_MEDIAN_SQL = """
SELECT obs_id,
       CASE WHEN col1 IS NULL OR isnan(col1)
            THEN (SELECT median(col1) FROM observations WHERE col1 IS NOT NULL AND NOT isnan(col1))
            ELSE col1 END AS col1_filled
FROM observations
"""


def impute_median_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """col1 with null and NaN replaced by a sketch-based median (one pass)."""
    obs = _observations(spark, tables_dir)
    m = stages.approx_median(obs, "col1", accuracy)
    v = F.col("col1")
    return obs.select("obs_id", F.when(v.isNull() | F.isnan(v), F.lit(m)).otherwise(v).alias("col1_filled"))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """col2 with nulls replaced by its commonest value (ties to the smallest)."""
    obs = _observations(spark, tables_dir)
    model = stages.ModeImputer(inputCols=["col2"], outputCols=["col2_filled"]).fit(obs)
    return model.transform(obs).select("obs_id", "col2_filled")


IMPUTE_MODE_SQL = """
WITH m AS (SELECT col2 FROM observations WHERE col2 IS NOT NULL
           GROUP BY col2 ORDER BY COUNT(*) DESC, col2 LIMIT 1)
SELECT obs_id, COALESCE(col2, (SELECT col2 FROM m)) AS col2_filled FROM observations
"""


# --- encoding ------------------------------------------------------------------------------

PATIENT_TEXT_FEATURES = ["sex", "cp", "restecg", "slope", "thal"]


def string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient text feature as a category index, commonest first (ties by
    text); null gets the index equal to the number of categories."""
    patients = read_table(spark, tables_dir, "patients")
    outs = [f"{c}_index" for c in PATIENT_TEXT_FEATURES]
    indexer = StringIndexer(
        inputCols=PATIENT_TEXT_FEATURES, outputCols=outs, stringOrderType="frequencyDesc", handleInvalid="keep"
    )
    return indexer.fit(patients).transform(patients).select("patient_id", *outs)


def _string_index_sql() -> str:
    ranks = []
    for c in PATIENT_TEXT_FEATURES:
        ranks.append(
            f"""LEFT JOIN (SELECT {c}, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS DOUBLE) AS i
                       FROM patients WHERE {c} IS NOT NULL GROUP BY {c}) r_{c} ON p.{c} = r_{c}.{c}"""
        )
    cols = ", ".join(
        f"COALESCE(r_{c}.i, (SELECT CAST(COUNT(DISTINCT {c}) AS DOUBLE) FROM patients)) AS {c}_index"
        for c in PATIENT_TEXT_FEATURES
    )
    return f"SELECT p.patient_id, {cols} FROM patients p " + " ".join(ranks)


STRING_INDEX_SQL = _string_index_sql()


def sorted_one_hot(column: str, output: str) -> list:
    """Stages for one indicator per category, categories sorted ascending, none
    dropped; null or unseen values give all zeros."""
    index = f"{column}__idx"
    return [
        StringIndexer(inputCol=column, outputCol=index, stringOrderType="alphabetAsc", handleInvalid="keep"),
        # The indexer reserves a last slot for null/unseen values; dropping that
        # slot leaves exactly one indicator per fitted category.
        OneHotEncoder(inputCol=index, outputCol=output, dropLast=True, handleInvalid="error"),
    ]


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """col2 as one indicator per sorted category."""
    obs = _observations(spark, tables_dir)
    model = Pipeline(stages=sorted_one_hot("col2", "vec")).fit(obs)
    return model.transform(obs).select("obs_id", vector_to_array("vec").alias("col2_onehot"))


ONE_HOT_SQL = """
WITH c AS (SELECT list_sort(list(DISTINCT col2)) AS cats FROM observations WHERE col2 IS NOT NULL)
SELECT obs_id, list_transform(c.cats, lambda x: CASE WHEN x = o.col2 THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS col2_onehot
FROM observations o, c
"""


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three features packed into one vector per complete row, label kept."""
    m = _measurements(spark, tables_dir)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="vec", handleInvalid="skip")
    return assembler.transform(m).select(
        "sample_id", vector_to_array("vec").alias("features"), F.col("target").alias("label")
    )


ASSEMBLE_FEATURES_SQL = """
SELECT sample_id, [feature1, feature2, feature3] AS features, target AS label FROM measurements
WHERE feature1 IS NOT NULL AND feature2 IS NOT NULL AND feature3 IS NOT NULL
  AND NOT isnan(feature1) AND NOT isnan(feature2) AND NOT isnan(feature3)
"""

_COMPLETE = (
    "feature1 IS NOT NULL AND feature2 IS NOT NULL AND feature3 IS NOT NULL "
    "AND NOT isnan(feature1) AND NOT isnan(feature2) AND NOT isnan(feature3)"
)


# --- scaling -------------------------------------------------------------------------------


def unit_variance(df: DataFrame, inputs: list[str], outputs: list[str]) -> DataFrame:
    """Divide by the sample deviation without centring (0 where it is 0)."""
    assembled = VectorAssembler(inputCols=inputs, outputCol="__vec").transform(df)
    scaler = StandardScaler(inputCol="__vec", outputCol="__scaled", withMean=False, withStd=True).fit(assembled)
    arr = vector_to_array(F.col("__scaled"))
    out = scaler.transform(assembled)
    return out.select(*df.columns, *[arr[i].alias(o) for i, o in enumerate(outputs)])


def scale_unit_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete measurement rows scaled to unit sample deviation, uncentred."""
    m = models.complete_rows(_measurements(spark, tables_dir), FEATURES)
    return unit_variance(m, FEATURES, ["scaled1", "scaled2", "scaled3"]).select(
        "sample_id", "scaled1", "scaled2", "scaled3"
    )


def _scaled_sql(kind: str, names: list[str]) -> str:
    if kind == "unit":
        stat = "stddev_samp"
        expr = "CASE WHEN COALESCE(s.s{i}, 0) = 0 THEN 0.0 ELSE feature{i} / s.s{i} END AS {n}"
        stats = ", ".join(f"{stat}(feature{i}) AS s{i}" for i in (1, 2, 3))
    else:
        expr = "CASE WHEN COALESCE(s.s{i}, 0) = 0 THEN 0.0 ELSE (feature{i} - s.m{i}) / s.s{i} END AS {n}"
        stats = ", ".join(f"avg(feature{i}) AS m{i}, stddev_pop(feature{i}) AS s{i}" for i in (1, 2, 3))
    cols = ", ".join(expr.format(i=i, n=n) for i, n in zip((1, 2, 3), names))
    return (
        f"WITH k AS (SELECT * FROM measurements WHERE {_COMPLETE}), s AS (SELECT {stats} FROM k) "
        f"SELECT sample_id, {cols} FROM k, s"
    )


SCALE_UNIT_VARIANCE_SQL = _scaled_sql("unit", ["scaled1", "scaled2", "scaled3"])


def zscore_pipeline(inputs: list[str], outputs: list[str]) -> Pipeline:
    """A pipeline fitting mean and population deviation per column."""
    return Pipeline(stages=[stages.ZScoreScaler(inputCols=inputs, outputCols=outputs)])


def scale_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete measurement rows centred and divided by the population deviation."""
    m = models.complete_rows(_measurements(spark, tables_dir), FEATURES)
    model = zscore_pipeline(FEATURES, ["z1", "z2", "z3"]).fit(m)
    return model.transform(m).select("sample_id", "z1", "z2", "z3")


SCALE_ZSCORE_SQL = _scaled_sql("z", ["z1", "z2", "z3"])


def model_roundtrip(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the z-score model, save it, load it back in a fresh step and score
    the same rows with the loaded copy."""
    path = model_dir or new_output_path(spark, "zscore_model")
    m = models.complete_rows(_measurements(spark, tables_dir), FEATURES)
    tracking.save_model(zscore_pipeline(FEATURES, ["z1", "z2", "z3"]).fit(m), path)
    loaded = tracking.load_model(path)
    return loaded.transform(m).select("sample_id", "z1", "z2", "z3")


# --- dates ---------------------------------------------------------------------------------


def cast_order_date(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """order_date text as a DATE; lenient mode gives null for bad text, strict
    mode fails on it."""
    d = F.col("order_date")
    parsed = dates.parse_date_text_strict(d, "order_date") if strict else dates.parse_date_text(d)
    return _observations(spark, tables_dir).select("obs_id", parsed.alias("order_date"))


_DATE_SQL = r"""CASE
  WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE) END"""

CAST_ORDER_DATE_SQL = f"SELECT obs_id, {_DATE_SQL} AS order_date FROM observations"


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day of every text column named like a date."""
    obs = _observations(spark, tables_dir)
    cols = dates.date_text_columns(obs)
    return dates.with_date_parts(obs.select("obs_id", *cols), cols)


DATE_PARTS_SQL = f"""
SELECT obs_id, CAST(year(d) AS INTEGER) AS order_date_year, CAST(month(d) AS INTEGER) AS order_date_month,
       CAST(day(d) AS INTEGER) AS order_date_day
FROM (SELECT obs_id, {_DATE_SQL} AS d FROM observations)
"""


# --- preprocessing by type -----------------------------------------------------------------

NUMERIC_SELECTED = ["col1"]
TEXT_SELECTED = ["col2", "data_col"]
DATE_SELECTED = ["order_date"]


def preprocessing_pipeline(numeric_cols: list[str], text_cols: list[str], date_cols: list[str]) -> Pipeline:
    """Dates to parts; numeric: exact median fill then population z-score;
    text: mode fill then sorted one-hot; numeric block first in ``features``."""
    nums = list(numeric_cols) + [f"{d}_{p}" for d in date_cols for p in ("year", "month", "day")]
    filled = [f"{c}__filled" for c in nums]
    zs = [f"{c}__z" for c in nums]
    texts_filled = [f"{c}__filled" for c in text_cols]
    onehots = [f"{c}__onehot" for c in text_cols]
    encode = []
    for c, o in zip(texts_filled, onehots):
        encode += sorted_one_hot(c, o)
    return Pipeline(
        stages=[
            stages.DateParts(inputCols=list(date_cols)),
            stages.MedianImputer(inputCols=nums, outputCols=filled),
            stages.ZScoreScaler(inputCols=filled, outputCols=zs),
            stages.ModeImputer(inputCols=list(text_cols), outputCols=texts_filled),
            *encode,
            VectorAssembler(inputCols=zs + onehots, outputCol="features_vec", handleInvalid="keep"),
        ]
    )


def preprocess_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed observation columns prepared by type into one feature array."""
    obs = _observations(spark, tables_dir)
    model = preprocessing_pipeline(NUMERIC_SELECTED, TEXT_SELECTED, DATE_SELECTED).fit(obs)
    return model.transform(obs).select("obs_id", vector_to_array("features_vec").alias("features"))


# --- splits --------------------------------------------------------------------------------


def random_split(spark: SparkSession, tables_dir: str, ratio: float = 0.8, seed: int | None = None) -> DataFrame:
    """Measurements split train/test by an approximate ratio."""
    return splits.random_split(_measurements(spark, tables_dir).select("sample_id"), "sample_id", ratio, seed)


def holdout_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded holdout: ceil(test_share * n) measurement rows are 'test'."""
    return splits.holdout_split(_measurements(spark, tables_dir).select("sample_id"), "sample_id", test_share, seed)


# --- fitted classifiers --------------------------------------------------------------------


def _training_rows(spark, tables_dir):
    return models.complete_rows(_measurements(spark, tables_dir), FEATURES, "target").withColumn(
        "label", F.col("target").cast("double")
    )


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised logistic regression on the complete rows, scoring them."""
    rows = _training_rows(spark, tables_dir)
    model = models.logistic(FEATURES, "label").fit(rows)
    return models.scored(model, rows, ["sample_id"])


def fit_logistic_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression with the unit L2 penalty on the summed loss."""
    rows = _training_rows(spark, tables_dir)
    n = rows.count()
    model = models.logistic(FEATURES, "label", l2_rows=n).fit(rows)
    return models.scored(model, rows, ["sample_id"])


def _holdout(spark, tables_dir):
    rows = _training_rows(spark, tables_dir)
    return splits.holdout_split(rows, "sample_id", 0.2, 42)


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest (seed 42) trained on the non-holdout rows; scores the holdout."""
    split = _holdout(spark, tables_dir)
    model = models.random_forest(FEATURES, "label").fit(split.filter(F.col("split") == "train"))
    out = models.scored(model, split.filter(F.col("split") == "test"), ["sample_id"])
    return out.select("sample_id", "prediction")


def fit_mlp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 64-64 network; 20% of the training rows are held for validation.
    Scores the holdout rows."""
    split = _holdout(spark, tables_dir)
    train = split.filter(F.col("split") == "train")
    fit_part = splits.random_split(train, "sample_id", 0.8, seed=7).filter(F.col("split") == "train")
    model = models.dense_network(FEATURES, "label", passes=10).fit(splits.dealt_evenly(fit_part, "sample_id"))
    return models.scored(model, split.filter(F.col("split") == "test"), ["sample_id"])


def predict_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every measurement with the fixed logistic model."""
    xs = [numeric.present(F.col(c)) for c in FEATURES]
    p = models.linear_probability(xs, GIVEN_WEIGHTS, GIVEN_INTERCEPT)
    return _measurements(spark, tables_dir).select(
        "sample_id", p.alias("probability"), F.when(p > 0.5, 1).when(p.isNotNull(), 0).alias("prediction")
    )


PREDICT_LABELS_SQL = f"""
SELECT sample_id, p AS probability, CASE WHEN p > 0.5 THEN 1 WHEN p IS NOT NULL THEN 0 END AS prediction
FROM (SELECT sample_id,
             CASE WHEN {_COMPLETE}
                  THEN 1.0 / (1.0 + exp(-(-2.0 + 1.0 * feature1 + -0.5 * feature2 + 0.1 * feature3))) END AS p
      FROM measurements)
"""


# --- evaluation ----------------------------------------------------------------------------


def rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with a non-null target and the rule prediction feature1 > 0."""
    f1 = F.col("feature1")
    return _measurements(spark, tables_dir).filter(F.col("target").isNotNull()).select(
        F.col("target").alias("label"),
        F.when(f1.isNotNull() & ~F.isnan(f1) & (f1 > 0), 1).otherwise(0).alias("prediction"),
    )


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and hard-label ROC AUC of the rule."""
    return evaluation.binary_metrics(rule_predictions(spark, tables_dir))


_COUNTS_SQL = """
WITH r AS (SELECT target AS y, CASE WHEN feature1 > 0 AND NOT isnan(feature1) THEN 1 ELSE 0 END AS p
           FROM measurements WHERE target IS NOT NULL),
c AS (SELECT COUNT(*) FILTER (WHERE y = 1 AND p = 1) AS tp, COUNT(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             COUNT(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn, COUNT(*) FILTER (WHERE y = 1 AND p <> 1) AS fn FROM r)
"""

BINARY_METRICS_SQL = _COUNTS_SQL + """
SELECT 'accuracy' AS metric, (tp + tn) / (tp + fp + tn + fn)::DOUBLE AS value FROM c
UNION ALL SELECT 'precision', CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END FROM c
UNION ALL SELECT 'recall', CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END FROM c
UNION ALL SELECT 'f1_score', CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn)::DOUBLE END FROM c
UNION ALL SELECT 'roc_auc', CASE WHEN tp + fn > 0 AND tn + fp > 0
                                 THEN (tp / (tp + fn)::DOUBLE + tn / (tn + fp)::DOUBLE) / 2 END FROM c
"""


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of actual by predicted class for the rule, zeros shown."""
    return evaluation.confusion_matrix(rule_predictions(spark, tables_dir))


CONFUSION_MATRIX_SQL = _COUNTS_SQL + """
SELECT 0 AS actual, 0 AS predicted, tn AS n FROM c UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c UNION ALL SELECT 1, 1, tp FROM c
"""


def run_log(
    spark: SparkSession, tables_dir: str, experiment: str = "rule_baseline", run_table: str | None = None
) -> DataFrame:
    """Append the rule's metrics as a new run of ``experiment`` and return the run table."""
    table = run_table or new_output_path(spark, "runs")
    tracking.log_metrics(binary_metrics(spark, tables_dir), experiment, table)
    return tracking.read_runs(spark, table)


# --- per-row formulas ----------------------------------------------------------------------


def numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy root, absolute value, distance, geometric and harmonic means per row."""
    x1, x2, x3 = (numeric.present(F.col(c)) for c in FEATURES)
    return _measurements(spark, tables_dir).select(
        "sample_id",
        numeric.heavy_root(x1).alias("heavy"),
        F.abs(x1).alias("abs1"),
        numeric.distance(x1, x2).alias("dist"),
        numeric.geometric_mean3(x1, x2, x3).alias("gmean"),
        numeric.harmonic_mean3(x1, x2, x3).alias("hmean"),
    )


NUMERIC_FEATURES_SQL = """
WITH m AS (SELECT sample_id,
                  CASE WHEN isnan(feature1) THEN NULL ELSE feature1 END AS x1,
                  CASE WHEN isnan(feature2) THEN NULL ELSE feature2 END AS x2,
                  CASE WHEN isnan(feature3) THEN NULL ELSE feature3 END AS x3 FROM measurements)
SELECT sample_id,
       CASE WHEN x1 * x1 + x1 * x1 * x1 >= 0 THEN sqrt(x1 * x1 + x1 * x1 * x1) END AS heavy,
       abs(x1) AS abs1,
       sqrt(x1 * x1 + x2 * x2) AS dist,
       CASE WHEN x1 > 0 AND x2 > 0 AND x3 > 0 THEN cbrt(x1 * x2 * x3) END AS gmean,
       CASE WHEN x1 <> 0 AND x2 <> 0 AND x3 <> 0 AND 1.0 / x1 + 1.0 / x2 + 1.0 / x3 <> 0
            THEN 3.0 / (1.0 / x1 + 1.0 / x2 + 1.0 / x3) END AS hmean
FROM m
"""
