"""Results do not depend on how the input is split into files and partitions."""

from __future__ import annotations

import os
import tempfile

import pytest

from flipwise.plans import addresses as A
from flipwise.plans import geo as G
from flipwise.plans import market as M
from flipwise.plans import models as MD
from flipwise.plans import portfolio as P
from flipwise.sources import tables

from .conftest import data_dir
from .oracle import rows_of_spark


@pytest.fixture(scope="module")
def split_tables(spark):
    """The sf0.001 tables rewritten as 13 files each."""
    base = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="split-")
    for name in tables.SCHEMAS:
        tables.read_table(spark, base, name, keep_nan=True).repartition(13) \
            .write.parquet(os.path.join(out, f"{name}.parquet"))
    return base, out


def _rows(df, digits=9):
    """Rows with floats cut to ``digits`` significant digits (sums may be
    added in another order when the partitions differ)."""
    out = []
    for r in rows_of_spark(df):
        out.append(tuple(float(f"{v:.{digits}g}") if isinstance(v, float) else v for v in r))
    return sorted(map(str, out))


@pytest.mark.parametrize("job", [
    M.neighbourhood_profile, A.distinct_postcodes, P.valuations_by_predicted_days,
    G.nearest_address_lookup, MD.price_model_cv_scores, P.portfolio_run_summary,
], ids=lambda f: f.__name__)
def test_same_result_when_split(spark, split_tables, job):
    single, split = split_tables
    assert _rows(job(spark, split)) == _rows(job(spark, single))
