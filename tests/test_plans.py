"""Physical plans stay inside the JVM and read only what they need."""

from __future__ import annotations

import pytest

from flipwise.plans import addresses as A
from flipwise.plans import geo as G
from flipwise.plans import market as M
from flipwise.plans import portfolio as P

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [
    A.address_part_counts, A.unmatched_listing_coordinates, M.neighbourhood_profile,
    M.neighbourhood_extended_profile, M.price_by_area_bin, M.sold_time_by_price_bin,
    M.value_time_means_by_quality, G.nearest_address_lookup, G.geocode_neighbourhood_pick,
    P.weekly_projected_profit,
], ids=lambda f: f.__name__)
def test_no_python_in_report_plans(spark, capsys, job):
    text = plan_text(job(spark, data_dir("sf0.001")), capsys)
    assert not any(node in text for node in PYTHON_NODES)


def test_enrichment_is_a_pruned_broadcast_join(spark, capsys):
    text = plan_text(M.neighbourhood_profile(spark, data_dir("sf0.001")), capsys)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "description" not in text and "source" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude)]" in text
