"""Offer and purchase reports, and searches and streams that must hold at any size."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flipwise.operators.comparables import comparables
from flipwise.operators.nearest import nearest_within
from flipwise.plans import addresses, common, market, models, offers
from flipwise.plans.common import BUDGET
from flipwise.sources import tables
from flipwise.streaming import jobs

from .conftest import data_dir
from .oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(offers.candidate_price_gap, offers.CANDIDATE_PRICE_GAP_SQL),
                                     (offers.days_to_sell_curve, offers.DAYS_TO_SELL_CURVE_SQL),
                                     (offers.candidate_comparables, offers.CANDIDATE_COMPARABLES_SQL)])
def test_reports_match_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), duck(data_dir(folder), sql))


def test_comparables_equal_brute_force(spark):
    """Crowded places, areas closer than 0.01, unknown areas and many equal rows."""
    random = np.random.default_rng(9)
    spots = [(float(a), float(b)) for a, b in random.normal(size=(12, 2)) * 0.004 + [10, 179.999]]
    areas = [None, 50.0, 50.001, 50.004, 50.009, 50.013, 60.25, 71.0, *random.integers(30, 90, 20).astype(float).tolist()]

    def row(i: int) -> tuple:
        lat, lon = spots[min(int(random.integers(20)), 11)]
        return i, lat, lon, int(random.integers(1, 3)), areas[random.integers(len(areas))]

    rows, points = [row(i) for i in range(400)], [row(i) for i in range(120)] + [(999, -10.0, 0.0, 1, 5.0)]
    columns = "latitude double, longitude double, rooms int, area double"
    found = comparables(spark.createDataFrame(points, f"point long, {columns}"), spark.createDataFrame(rows, f"id long, {columns}"),
                        1000.0, ["rooms"], "point", "id", "area", 5)
    got = {}
    for r in found.orderBy("point", "place").collect():
        got.setdefault(r["point"], []).append(r["id"])

    def distance(a: tuple, b: tuple) -> float:
        p, q, dl = math.radians(a[1]), math.radians(b[1]), math.radians(a[2] - b[2])
        return 6_371_000 * math.acos(min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(dl)))

    for p in points:
        near = [(0 if p[1:3] == r[1:3] else distance(p, r), math.inf if None in (p[4], r[4]) else float(f"{abs(p[4] - r[4]):.2f}"), r[0])
                for r in rows if r[3] == p[3]]
        assert got.get(p[0], []) == [r[2] for r in sorted(n for n in near if n[0] <= 1000)[:5]]


def test_comparables_read_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def area(i: int) -> float:
        read.add(1)
        return float(i)

    rows = spark.range(40).select("id", F.lit(10.0).alias("latitude"), F.lit(20.0).alias("longitude"), F.lit(2).alias("rooms"), area("id").alias("area"))
    points = spark.createDataFrame([(1, 10.0, 20.0, 2, 7.0)], "point long, latitude double, longitude double, rooms int, area double")
    found = comparables(points, rows, 1000.0, ["rooms"], "point", "id", "area", 3)
    assert {r["id"] for r in found.collect()} == {6, 7, 8}
    assert read.value == 40


def test_nearest_point_across_the_180th_meridian(spark):
    points = spark.createDataFrame([(1, 0.0, 179.9999), (2, 10.0, -180.0), (3, 0.0, 0.0)], "id long, latitude double, longitude double")
    targets = spark.createDataFrame([(7, 0.0, -179.9999), (8, 10.0, 180.0), (9, 0.0, 179.99)], "row long, latitude double, longitude double")
    found = nearest_within(points, targets, 150.0, ["id"], ["row"], "row").collect()
    assert {r["id"]: r["row"] for r in found} == {1: 7, 2: 8}


def test_sketched_distinct_counts_are_exact_while_small(spark, small):
    exact = {r["part"]: r["n_distinct"] for r in addresses.address_part_distinct_counts(spark, small).collect()}
    rough = {r["part"]: r["n_distinct_approx"] for r in addresses.address_part_distinct_approx(spark, small).collect()}
    assert rough == exact


def test_profile_stream_without_broadcast(spark, odd):
    paths = jobs.StreamPaths.fresh(spark, "profile_any_size")
    jobs.neighbourhood_profile_stream(spark, tables.table_path(odd, "listings"), tables.addresses(spark, odd), paths, 0).awaitTermination()
    found = jobs.PublishedTable(spark, f"{paths.sink}/profile", jobs.PROFILE_SCHEMA).read()
    assert_same_rows(found, duck(odd, market.NEIGHBOURHOOD_PROFILE_SQL))


def test_profile_stream_adds_up_batches(spark, small):
    paths = jobs.StreamPaths.fresh(spark, "profile_batches")
    source = f"{paths.sink}/source"
    spark.read.parquet(tables.table_path(small, "listings")).repartition(130).write.parquet(source)
    jobs.neighbourhood_profile_stream(spark, source, tables.addresses(spark, small), paths).awaitTermination()
    found = jobs.PublishedTable(spark, f"{paths.sink}/profile", jobs.PROFILE_SCHEMA).read()
    assert_same_rows(found, duck(small, market.NEIGHBOURHOOD_PROFILE_SQL))


def test_price_ranges_have_one_relative_width(spark, small):
    rows = models.candidate_price_intervals(spark, small).where("price_prediction <> 0").withColumn(
        "share", (F.col("price_high") - F.col("price_low")) / F.abs("price_prediction"))
    low, high = rows.agg(F.min("share"), F.max("share")).first()
    assert 0 < low and high - low < 1e-9


def test_price_ranges_join_listings_to_addresses_once(spark, small, monkeypatch):
    joined, join = [], common.enrich_listings
    monkeypatch.setattr(common, "enrich_listings", lambda *args: joined.append(1) or join(*args))
    models.candidate_price_intervals(spark, small)
    assert len(joined) == 1
    assert not any("addresses" in file for file in models.fit_rows(spark, small).price_rows.inputFiles())


def test_price_ranges_hold_nine_in_ten_held_out_errors(spark, small):
    held_out = models.fold_predictions(models._validation_rows(spark, small), models.PRICE_FEATURES, "value", True).where("_pred <> 0")
    errors = np.sort([abs(r["value"] - r["_pred"]) / abs(r["_pred"]) for r in held_out.where("value is not null").collect()])
    row = models.candidate_price_intervals(spark, small).where("price_prediction > 0").first()
    margin = (row["price_high"] - row["price_prediction"]) / row["price_prediction"]
    assert margin == pytest.approx(errors[math.ceil(0.9 * (len(errors) + 1)) - 1])
    assert (errors <= margin * (1 + 1e-9)).mean() >= 0.9


def test_purchases_stay_within_the_budget(spark, small):
    rows = offers.purchase_cash_flow(spark, small).orderBy("week_bin").collect()
    assert 0 < sum(r["cost"] for r in rows) <= BUDGET
    assert rows[-1]["cumulative_profit"] == pytest.approx(sum(r["profit"] for r in rows))


def test_drift_accounts_for_every_purchase(spark, small):
    _, selection = offers.run_selection(spark, small)
    bought = selection.flags.where("portfolio = 1 and lucro_por_dia > 0").groupBy("run_id").agg(F.count_distinct("candidate_id")).collect()
    bought, runs = dict(map(tuple, bought)), sorted(r[0] for r in tables.valuations(spark, small).select("run_id").distinct().collect())
    changes = offers.run_selection_drift(spark, small).groupBy("run_from", "change").count().collect()
    changes = {(r[0], r[1]): r[2] for r in changes}
    for a, b in zip(runs, runs[1:]):
        assert bought.get(a, 0) + changes.get((a, "added"), 0) - changes.get((a, "dropped"), 0) == bought.get(b, 0)
