"""Fitted statistics, splits and models: exact against brute force where the
answer is exact, against a NumPy optimum or an accuracy floor where it is not."""

from __future__ import annotations

import math
import os
import random
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from kiln.plans import modeling


def _numpy_logistic(X, y, l2_sum=False, iters=60):
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y)
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb
        if l2_sum:
            reg = np.eye(len(w))
            reg[-1, -1] = 0
            g = g + reg @ w
            H = H + reg
        else:
            g, H = g / len(y), H / len(y)
        w = w - np.linalg.solve(H, g)
    return 1 / (1 + np.exp(-Xb @ w))


def _noisy_rows(spark):
    """Rows whose label is whether x is above y, but for every tenth, which makes trees deep."""
    noise = F.pmod(F.xxhash64("id"), F.lit(10)) == 0
    return spark.range(6000).select(
        "id", (F.col("id") % 61).cast("double").alias("x"), (F.col("id") * 7 % 59).cast("double").alias("y")
    ).withColumn("label", ((F.col("x") > F.col("y")) != noise).cast("double"))


def test_run_log_appends_new_runs(spark, tables):
    table = tempfile.mkdtemp(prefix="kiln-runs-") + "/runs"
    modeling.run_log(spark, tables, "exp", table)
    runs = modeling.run_log(spark, tables, "exp", table).collect()
    ids = {r.run_id for r in runs}
    assert len(ids) == 2 and len(runs) == 10
    by_run = {}
    for r in runs:
        by_run.setdefault(r.run_id, {})[r.metric] = r.value
    a, b = by_run.values()
    assert a == b


def test_preprocessed_features_are_scaled_numbers_then_indicators(spark, tables):
    rows = modeling.preprocess_by_type(spark, tables).toPandas()
    features = np.array(rows["features"].tolist())
    assert np.abs(features[:, :4].mean(axis=0)).max() < 1e-6  # col1, year, month and day
    assert np.allclose(features[:, :4].std(axis=0), 1)
    assert set(np.unique(features[:, 4:])) <= {0.0, 1.0}
