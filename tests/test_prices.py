"""Price reports against reference SQL and plain versions, and typed addresses against brute force."""

from __future__ import annotations

import itertools
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from flipwise.operators.similar_text import similar_pairs
from flipwise.plans import models, offers, prices
from flipwise.sources import tables

from .conftest import data_dir
from .oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(prices.suspect_listing_prices, prices.SUSPECT_LISTING_PRICES_SQL),
                                     (prices.renovation_budget, prices.RENOVATION_BUDGET_SQL),
                                     (prices.valuation_hindsight, prices.VALUATION_HINDSIGHT_SQL)])
def test_reports_match_reference_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)), duck(data_dir(folder), sql))


def test_every_enriched_listing_is_clean_or_suspect(spark, small, tmp_path):
    suspects = prices.suspect_listing_prices(spark, small, str(tmp_path / "out")).count()
    written = {r["outcome"]: r["count"] for r in spark.read.parquet(str(tmp_path / "out")).groupBy("outcome").count().collect()}
    assert written["quarantine"] == suspects > 0
    assert sum(written.values()) == prices.enriched_listings(spark, small).count()


def test_price_index_equals_a_regression_on_indicators(spark, odd):
    first = duck(odd, """
        SELECT month, dense_rank() OVER (ORDER BY latitude, longitude) - 1 AS building, ln(value / useful_area) AS y
        FROM (SELECT DISTINCT ON (listing_id) *, date_trunc('month', scraped_at)::DATE AS month FROM listings ORDER BY listing_id, scraped_at)
        WHERE value > 0 AND useful_area > 0 AND NOT isnan(value) AND NOT isnan(useful_area) AND NOT isnan(latitude) AND NOT isnan(longitude)""")
    months = sorted(first["month"].unique())
    design = np.zeros((len(first), len(months) + first["building"].max() + 1))
    design[range(len(first)), [months.index(m) for m in first["month"]]] = 1
    design[range(len(first)), len(months) + first["building"]] = 1
    effects = np.linalg.lstsq(design, first["y"], rcond=None)[0][:len(months)]
    found = prices.building_price_index(spark, odd).orderBy("month").collect()
    assert [r["price_index"] for r in found] == pytest.approx(list(100 * np.exp(effects - effects[0])))
    assert [r["n_listings"] for r in found] == [int((first["month"] == m).sum()) for m in months]


def test_months_without_a_common_building_have_no_index():
    pairs = {(1, 1): 1.0, (1, 2): -1.0, (2, 1): -1.0, (2, 2): 1.0, (3, 3): 0.0}
    assert prices.month_effects(pairs, {1: -0.5, 2: 0.5, 3: 0.0}) == {1: 0.0, 2: 0.5}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_pairs_equal_brute_force(spark):
    random = np.random.default_rng(5)
    texts = sorted({"".join(random.choice(list("abé"), random.integers(0, 9))) for _ in range(150)})
    left, right = [(i % 2, t) for i, t in enumerate(texts)], [(i % 3, t) for i, t in enumerate(texts)]
    found = similar_pairs(spark.createDataFrame([*left, (0, None)], "k int, a string"), spark.createDataFrame([*right, (None, "ab")], "k int, b string"),
                          ["k"], "a", "b", 2)
    want = [(k, a, b, distance(a, b)) for (k, a), (m, b) in itertools.product(left, right) if k == m and distance(a, b) <= 2]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_pieces_of_texts_are_not_broadcast(spark, capsys):
    texts = spark.range(50).select(F.lit(1).alias("k"), F.concat(F.lit("street "), "id").alias("a"))
    capsys.readouterr()
    similar_pairs(texts, texts.withColumnRenamed("a", "b"), ["k"], "a", "b", 2).explain()
    text = capsys.readouterr().out
    assert "SortMergeJoin" in text and "Broadcast" not in text


def typed_form(text: str) -> str:
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).lower()
    return " ".join("".join(c if c.isalnum() else " " for c in bare).split())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offers_find_the_most_similar_address(spark, folder):
    base, known = data_dir(folder), {}
    for r in tables.addresses(spark, base).collect():
        fields = r["endereco"].split(",")
        if len(fields) >= 4 and " - " in fields[-4]:
            number, bairro = fields[-4].split(" - ", 1)
            if number.strip().isdigit():
                known.setdefault(int(number), []).append((typed_form(fields[0]) + " " + typed_form(bairro), r["row_index"], fields[-4].split("-")[-1]))
    fitted = models.fit_models(spark, base)
    seen = {r["bairro"] for r in fitted.encoder.lookup.collect()}
    found = {r["offer_id"]: r for r in offers.offer_valuation(spark, base, fitted).collect()}
    rows = tables.offers(spark, base).collect()
    assert len(found) == len(rows)
    for r in rows:
        near = []
        if None not in (r["street"], r["number"], r["bairro"]):
            key = typed_form(r["street"]) + " " + typed_form(r["bairro"])
            near = sorted((d, i, b) for k, i, b in known.get(r["number"], []) if (d := distance(key, k)) <= 2)
        best, got = near[0] if near else (None, None, None), found[r["offer_id"]]
        assert (got["edits"], got["row_index"], got["bairro"]) == best
        assert (got["price_prediction"] is not None) == (best[2] in seen)
        assert (got["market_prediction"] is not None) == (best[2] in seen and r["interior_quality"] is not None)


def test_an_offer_is_valued_like_a_candidate_at_its_address(spark, small):
    """The same apartments, once with a typed address and once with coordinates."""
    fitted = models.fit_models(spark, small)
    valued = offers.offer_valuation(spark, small, fitted).where("price_prediction is not null")
    columns = ["rooms", "garages", "useful_area", "interior_quality", "value"]
    same = valued.select("offer_id", F.col("bairro")).join(tables.offers(spark, small).select("offer_id", *columns), "offer_id")
    priced = models.price_rows(same.withColumnRenamed("offer_id", "candidate_id"), fitted)
    scored = models.score_rows(priced, fitted).select(F.col("candidate_id").alias("offer_id"), "price_prediction", "market_prediction")
    assert_same_rows(valued.select(scored.columns), scored.toPandas())
