"""Streaming jobs resume after a stop with the same result as one run, and the
current-state merge does not depend on batch order or replays."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flipwise.operators.upsert import CurrentTable, latest_per_key
from flipwise.plans import geo, market
from flipwise.sources import tables
from flipwise.streaming import jobs

from .conftest import data_dir
from .oracle import assert_same_rows, duck, rows_of_spark


def split_source(spark, base, name, parts, key):
    """Write ``name`` as ``parts`` files, one per hash bucket of ``key``."""
    folder = tempfile.mkdtemp(prefix=f"src-{name}-")
    df = tables.read_table(spark, base, name, keep_nan=True)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def staged(folder, upto):
    """A source folder exposing the first ``upto`` part files (as links)."""
    target = tempfile.mkdtemp(prefix="stage-")
    return target, lambda n: [os.symlink(os.path.join(folder, f"part{i}", f), os.path.join(target, f"p{i}-{f}"))
                              for i in range(n) for f in os.listdir(os.path.join(folder, f"part{i}"))
                              if f.endswith(".parquet") and not os.path.exists(os.path.join(target, f"p{i}-{f}"))]


def run_twice(spark, base, name, key, job, paths=None, **kw):
    folder = split_source(spark, base, name, 3, key)
    target, expose = staged(folder, 3)
    paths = paths or jobs.StreamPaths(tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-"))
    expose(1)
    job(spark, base, paths=paths, source=target, **kw)
    expose(3)
    return job(spark, base, paths=paths, source=target, **kw)


def test_listing_ingest_resumes(spark):
    base = data_dir("odd")
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="sink-"), tempfile.mkdtemp(prefix="ckpt-"))
    out = run_twice(spark, base, "listings", "listing_id", jobs.listing_stream_ingest, paths=paths)
    rows = tables.listings(spark, base, keep_nan=True)
    from flipwise.operators.quality import listing_rules, with_checks
    checked = with_checks(rows, listing_rules(rows))
    valid = checked.where("valid").drop("valid", "reason")
    want = latest_per_key(valid, ["listing_id"], ["scraped_at"]).toPandas()
    assert_same_rows(out, want)
    # every failing row is quarantined exactly once, with its reason
    quarantined = spark.read.parquet(f"{paths.sink}/quarantine")
    assert quarantined.count() == checked.where(~F.col("valid")).count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_valuation_dedup_resumes(spark):
    base = data_dir("odd")
    # copies share a valuation_id; split by candidate so copies may land in different files
    out = run_twice(spark, base, "valuations", "run_id", jobs.valuation_stream_dedup)
    want = tables.valuations(spark, base).dropDuplicates(["valuation_id"])
    assert out.count() == want.count() == out.select("valuation_id").distinct().count()


def test_geocode_ingest_resumes(spark):
    base = data_dir("odd")
    out = run_twice(spark, base, "geocodes", "response_id", jobs.geocode_stream_ingest)
    assert_same_rows(out, geo.geocode_address_table(spark, base).toPandas())


def test_profile_stream_resumes(spark):
    base = data_dir("sf0.001")
    out = run_twice(spark, base, "listings", "listing_id", jobs.listing_stream_neighbourhood_profile)
    assert_same_rows(out, market.neighbourhood_profile(spark, base).toPandas())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_listing_history_resumes_and_takes_late_scrapes(spark, folder):
    """Batches split by scrape, so that most listings' states come in pieces."""
    out = run_twice(spark, data_dir(folder), "listings", "scraped_at", jobs.listing_history)
    assert_same_rows(out, duck(data_dir(folder), jobs.LISTING_HISTORY_SQL))


def test_a_late_scrape_splits_a_state_and_joins_two(spark, tmp_path):
    def scrape(listing: int, day: int, value: float | None) -> tuple:
        at = datetime(2024, 1, day)
        return listing, at, None, value, 0, [at]

    history = jobs.ListingHistory(spark, str(tmp_path / "history"))
    history.merge(spark.createDataFrame([scrape(1, 1, 5.0), scrape(1, 9, 5.0), scrape(2, 1, None), scrape(2, 5, 7.0)], jobs.HISTORY))
    history.append(spark.createDataFrame([scrape(1, 4, 6.0), scrape(2, 3, None), scrape(2, 5, 7.0)], jobs.HISTORY), 0)
    days = [(r["listing_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["value"], len(r["scrapes"])) for r in history.read().collect()]
    assert sorted(days) == [(1, 1, 4, 5.0, 1), (1, 4, 9, 6.0, 1), (1, 9, None, 5.0, 1), (2, 1, 5, None, 2), (2, 5, None, 7.0, 1)]
    before = history.read().orderBy("listing_id", "valid_from").collect()
    history.compact(0)
    assert history.read().orderBy("listing_id", "valid_from").collect() == before


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.LongType())])
    table = CurrentTable(spark, str(tmp_path / "state"), schema, ["id"], ["at"], buckets=8)
    table.merge(spark.range(200).selectExpr("id", "1L AS at"))
    before = {p for p in (tmp_path / "state").rglob("*.parquet")}
    table.merge(spark.createDataFrame([(17, 2)], schema))
    written = {p.parent.name for p in (tmp_path / "state").rglob("*.parquet") if p not in before}
    assert len(written) == 1 and len({p.parent.name for p in before}) == 8
    assert sorted(map(tuple, table.read().collect())) == [(i, 2 if i == 17 else 1) for i in range(200)]


def test_merge_is_order_free_and_idempotent(spark):
    base = data_dir("odd")
    rows = tables.listings(spark, base, keep_nan=True)
    early = rows.where(F.col("scraped_at") < "2025-01-01")
    late = rows.where(F.col("scraped_at") >= "2025-01-01")
    t = CurrentTable(spark, tempfile.mkdtemp(prefix="cur-"), tables.LISTINGS, ["listing_id"], ["scraped_at"])
    t.merge(late)
    t.merge(early)
    t.merge(late)
    once = latest_per_key(rows, ["listing_id"], ["scraped_at"])
    assert sorted(map(str, rows_of_spark(t.read()))) == sorted(map(str, rows_of_spark(once)))


def test_log_append_compact_and_replay(spark):
    base = data_dir("odd")
    rows = tables.listings(spark, base, keep_nan=True)
    parts = [rows.where(F.pmod(F.xxhash64("listing_id", "scraped_at"), F.lit(4)) == i) for i in range(4)]
    t = CurrentTable(spark, tempfile.mkdtemp(prefix="log-"), tables.LISTINGS, ["listing_id"], ["scraped_at"])
    t.append(parts[2], 0)
    t.append(parts[0], 1)
    t.append(parts[0], 1)  # a replayed batch
    t.compact(1)
    t.append(parts[3], 2)
    t.append(parts[1], 3)
    t.compact(2)
    t.append(parts[2], 4)  # a late replay of old rows changes nothing
    once = latest_per_key(rows, ["listing_id"], ["scraped_at"])
    assert sorted(map(str, rows_of_spark(t.read()))) == sorted(map(str, rows_of_spark(once)))


def test_stop_while_publishing_loses_nothing(spark, tmp_path, monkeypatch):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.LongType())])
    table = CurrentTable(spark, str(tmp_path / "state"), schema, ["id"], ["at"])
    table.merge(spark.createDataFrame([(1, 1), (2, 1)], schema))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "json", stop)  # the new version is there, but not yet current
        with pytest.raises(KeyboardInterrupt):
            table.merge(spark.createDataFrame([(2, 2), (3, 2)], schema))
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 1)]
    table.merge(spark.createDataFrame([(2, 2), (3, 2)], schema))
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 2), (3, 2)]
