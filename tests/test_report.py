"""Tests for report labels, sort order and name validation, using hand-computed cases."""

from __future__ import annotations

from areascore import schemas
from areascore.operators.geography import build_area_code_lookup
from tests.building import catalog, collect_as_dict, observations, table

COUNTY_KEYS = [(1, "01", "N", "Norr län", "01 Norr län", "Region 1")]
MUNICIPALITY_KEYS = [
    ("0114", "Town 114", "01", "Norr län"),
    ("0305", "Town 305", "03", "Syd län"),
] * 2


def test_each_county_sorts_directly_before_its_municipalities(spark):
    lookup_df = build_area_code_lookup(
        table(spark, schemas.MUNICIPALITY_KEYS, MUNICIPALITY_KEYS)
    )

    assert collect_as_dict(lookup_df, "position", "m_id_text") == {
        1: "01",
        2: "0114",
        3: "03",
        4: "0305",
    }
