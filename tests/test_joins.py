"""The skew-aware join gives the same rows whether it broadcasts or salts."""

from __future__ import annotations

from pyspark.sql import functions as F

from flipwise.operators.enrichment import LISTING_FIELDS, enrich
from flipwise.operators.joins import hot_keys, skew_aware_join
from flipwise.sources import tables

from .conftest import data_dir
from .oracle import rows_of_spark


def test_salted_enrichment_equals_broadcast(spark):
    base = data_dir("odd")
    listings, addresses = tables.listings(spark, base), tables.addresses(spark, base)
    broadcast = enrich(listings, addresses, LISTING_FIELDS, ["row_index"])
    salted = enrich(listings, addresses, LISTING_FIELDS, ["row_index"], max_broadcast_rows=0)
    assert sorted(map(str, rows_of_spark(broadcast))) == sorted(map(str, rows_of_spark(salted)))


def test_hot_key_is_found_and_join_kinds_hold(spark):
    # one key holds a third of the rows
    big = spark.range(3000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v")) \
        .unionByName(spark.range(1500).select(F.lit(99).cast("long").alias("k"), F.col("id").alias("v")))
    small = spark.createDataFrame([(99, "hot"), (99, "hot-twin"), (1, "one"), (50, "none")], "k long, tag string")
    assert [r["k"] for r in hot_keys(big, ["k"], fraction=0.2, min_share=0.2).collect()] == [99]
    for how in ["inner", "left", "left_semi", "left_anti"]:
        want = big.join(small, ["k"], how)
        got = skew_aware_join(big, small, ["k"], how, max_broadcast_rows=0, salts=8, sample_fraction=0.2)
        assert sorted(map(str, rows_of_spark(got))) == sorted(map(str, rows_of_spark(want))), how
