"""CSV files with damaged records, and the clean address table."""

from __future__ import annotations

import datetime
import unicodedata

import pytest
from pyspark.sql import types as T

from flipwise.plans import addresses
from flipwise.plans.sql_views import ENRICHED_LISTINGS
from flipwise.sources import tables
from flipwise.sources.csv_io import import_csv

from .conftest import data_dir
from .oracle import assert_same_rows, duck


def test_csv_import_keeps_damaged_records_as_text(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampType()),
                           T.StructField("size", T.DoubleType()), T.StructField("note", T.StringType())])
    at = "2024-05-06T07:08:09.123456Z"
    lines = ["id,at,size,note", f"1,{at},0.1,", f'2,{at},NaN,""', f'3,{at},1e3,"a, ""b""\nsecond line "', f"4,{at},ask,x", "5", f"6,{at},1,a,b", "7,,,  y"]
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")  # damaged on purpose
    (tmp_path / "source" / "b.csv").write_text("id,at,size,note\n", encoding="utf-8")
    loaded, damaged = import_csv(spark, str(tmp_path / "source"), schema, str(tmp_path / "table"))
    rows = {r["id"]: tuple(r)[1:] for r in loaded.collect()}
    moment = rows[1][0]
    assert moment.astimezone(datetime.timezone.utc).isoformat() == "2024-05-06T07:08:09.123456+00:00"
    assert rows == {1: (moment, 0.1, None), 2: (moment, None, ""), 3: (moment, 1000.0, 'a, "b"\nsecond line '), 7: (None, None, "  y")}
    assert sorted(r[0] for r in damaged.collect()) == [f"4,{at},ask,x", "5", f"6,{at},1,a,b"]


def plain(text: str | None) -> str | None:
    return " ".join(unicodedata.normalize("NFC", text or "").split()) or None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_address_master_equals_plain_version(spark, folder):
    groups = {}
    for r in tables.addresses(spark, data_dir(folder)).collect():
        groups.setdefault((r["latitude"], r["longitude"]), []).append((r["row_index"], r["endereco"], r["new_bairro"]))
    expected = {}
    for at, rows in groups.items():
        index, text, named = min(rows)
        text, named = plain(text), plain(named)
        fields = (text or "").split(",")
        own = plain(fields[-4].partition(" - ")[2]) if len(fields) > 3 else None
        expected[at] = (index, len(rows), text, own, named, own or named, own.lower() == named.lower() if own and named else None)
    assert {(r[0], r[1]): tuple(r)[2:] for r in addresses.address_master(spark, data_dir(folder)).collect()} == expected


def test_address_text_form_changes_nothing(spark, tmp_path):
    columns = [f.name for f in tables.ADDRESSES]
    texts = ["Rua A, 1 - São José - Sul,\tCuritiba - PR, 80000, Brasil", " Rua A, 1 -  São José - Sul, Curitiba - PR, 80000, Brasil \t"]
    for i, text in enumerate(texts):
        rows = spark.createDataFrame([(1, text, "são josé - SUL ", None, 1.0, 2.0)], tables.ADDRESSES).select(columns)
        rows.write.parquet(str(tmp_path / str(i) / "addresses.parquet"))
    first, second = (addresses.address_master(spark, str(tmp_path / str(i))).first() for i in range(2))
    assert first == second and (first["bairro"], first["agrees"]) == ("São José - Sul", True)


def test_trimmed_audit_lists_different_places_only(spark, odd):
    rows = addresses.address_neighbourhood_audit(spark, odd, trim=True).collect()
    assert 0 < len(rows) < addresses.address_neighbourhood_audit(spark, odd).count()
    assert all(plain(r["bairro"]) != plain(r["new_bairro"]) or r["bairro"] is None for r in rows)


def test_audit_lists_rows_whose_neighbourhoods_differ(spark, odd):
    rows = duck(odd, f"WITH {ENRICHED_LISTINGS} SELECT listing_id, scraped_at, bairro, new_bairro FROM enriched_listings")
    parsed, geocoded = (rows[c].str.rstrip() for c in ("bairro", "new_bairro"))
    differ = rows[(parsed != geocoded) | parsed.isna() | geocoded.isna()]
    assert_same_rows(addresses.address_neighbourhood_audit(spark, odd), differ)
