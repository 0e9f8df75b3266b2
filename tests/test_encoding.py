"""Location encoding, rare grouping, shares and decile bands on hand-made rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from flipwise.operators.encoding import LocationEncoder, fold_lookups, rare_grouping, share_merge_lookup

ROW = "bairro string, rooms int, garages int, useful_area double, value double, time_on_market double, sold int"


def rows(spark, counts):
    data = []
    for name, n in counts.items():
        for i in range(n):
            data.append((name, 2, 1, 50.0 + i, 1000.0 * (i + 1), 10.0, i % 2))
    data.append((None, 1, 1, 1.0, 1.0, 1.0, 1))
    return spark.createDataFrame(data, ROW)


def test_threshold_is_strict(spark):
    got = {r["bairro"]: (r["bairro_count"], r["bairro_categ"])
           for r in rare_grouping(rows(spark, {"a": 50, "b": 51}), "bairro", 50).collect()}
    assert got == {"a": (50, "outros"), "b": (51, "b")}


def test_encoder_drops_unseen_and_null_and_never_learns_from_scored_rows(spark):
    fit = rows(spark, {"a": 50, "b": 51})
    model = LocationEncoder().fit(fit)
    scored = spark.createDataFrame([("a", 9), ("b", 9), ("zzz", 9), (None, 9)], "bairro string, k int")
    got = {r["bairro_categ"]: r["value_bairro_categ"] for r in model.transform(scored).collect()}
    assert set(got) == {"outros", "b"}
    assert got["b"] == pytest.approx(np.mean([1000.0 * (i + 1) for i in range(51)]))


def test_fold_lookups_equal_a_fit_on_the_other_folds(spark):
    fit = rows(spark, {"a": 80, "b": 60, "c": 30}).withColumn("fold", (F.col("useful_area") % 3).cast("int"))
    lookups = fold_lookups(fit, "fold", [0, 1, 2]).collect()
    for f in range(3):
        direct = {r["bairro"]: r for r in LocationEncoder().fit(fit.where(F.col("fold") != f)).lookup.collect()}
        mine = {r["bairro"]: r for r in lookups if r["_holdout"] == f}
        assert set(direct) == set(mine)
        for k in direct:
            assert direct[k]["bairro_categ"] == mine[k]["bairro_categ"]
            assert direct[k]["value_bairro_categ"] == pytest.approx(mine[k]["value_bairro_categ"])


def test_share_merge_keeps_exactly_one_percent(spark):
    data = [("big",)] * 189 + [("one",)] * 2 + [("half",)] * 1 + [(None,)] * 5
    df = spark.createDataFrame(data, "bairro string")
    got = {r["bairro"]: r["bairro_merged"] for r in share_merge_lookup(df).collect()}
    assert got == {"big": "big", "one": "one", "half": "Other"}
