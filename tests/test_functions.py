"""Column functions on hand-made rows, odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flipwise.functions.address import neighbourhood, postcode, rstrip_unicode, street
from flipwise.functions.geocoder import neighbourhood_from_components
from flipwise.functions.numeric import apply_caps, trunc_bin
from flipwise.sources.tables import ADDRESS_COMPONENT


def test_address_parts(spark):
    df = spark.createDataFrame(
        [("Rua A, 12 - Vila Nova, Sao Paulo - SP, 01000-000, Brazil",), ("Sao Paulo, Brazil",),
         ("Cidade - UF, Pais",), ("Rua B, 1 - Vila Santa-Clara, Cidade - UF, 1, Pais",), (None,)], "a string")
    got = df.select(street("a").alias("rua"), postcode("a").alias("cep"), neighbourhood("a").alias("b")).collect()
    assert tuple(got[0]) == ("Rua A", " 01000-000", " Vila Nova")
    assert tuple(got[1]) == ("Sao Paulo", "Sao Paulo", None)
    assert tuple(got[2]) == (" UF", "Cidade - UF", None)
    # a hyphenated neighbourhood keeps only the text after its last hyphen
    assert got[3]["b"] == "Clara"
    assert tuple(got[4]) == (None, None, None)


def test_rstrip_removes_unicode_white_space_only_at_the_end(spark):
    df = spark.createDataFrame([(" Vila\t   ",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(rstrip_unicode("s")).collect()]
    assert got == [" Vila", "x", None]


def test_trunc_bin_truncates_toward_zero(spark):
    df = spark.createDataFrame([(6.9,), (7.0,), (-3.0,), (-8.0,), (None,)], "x double")
    got = [r[0] for r in df.select(trunc_bin(F.col("x"), 7)).collect()]
    assert got == [0, 7, 0, -7, None]


def test_caps_turn_null_and_nan_into_the_cap(spark):
    df = spark.createDataFrame([(4, 1.0), (5, float("nan")), (6, None), (None, -2.0)], "r int, a double")
    got = apply_caps(df, {"r": 5, "a": 1.5}).collect()
    assert [r["r"] for r in got] == [4, 5, 5, 5]
    assert [r["a"] for r in got] == [1.0, 1.5, 1.5, -2.0]
    same = apply_caps(df, {"r": -1}).collect()
    assert [r["r"] for r in same] == [4, 5, 6, None]


def test_neighbourhood_from_components(spark):
    schema = f"c array<{ADDRESS_COMPONENT.simpleString()}>"
    zone = {"long_name": "Zona Sul", "short_name": "ZS", "types": ["sublocality"]}
    hood = {"long_name": "Moema", "short_name": "M", "types": ["political", "sublocality"]}
    street_ = {"long_name": "Rua X", "short_name": "X", "types": ["route"]}
    df = spark.createDataFrame([([street_, zone, hood],), ([street_],), ([],), (None,),
                                ([{"long_name": None, "short_name": None, "types": None}, street_],)], schema)
    got = [r[0] for r in df.select(neighbourhood_from_components(F.col("c"))).collect()]
    assert got == ["Moema", "Rua X", None, None, None]


def test_haversine_matches_a_known_distance(spark):
    from flipwise.functions.geo import haversine_m
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert math.isclose(d, 6_371_000 * math.pi / 180, rel_tol=1e-12)
