"""Key columns, codes and rules shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

# A slice holds one indicator's values for all areas; a cell is one area's value within a slice.
# Every key treats a null gender as a distinct value.
SLICE_KEY = ("kpi", "gender", "year")
CELL_KEY = (*SLICE_KEY, "municipality_id")
SERIES_KEY = ("kpi", "gender", "municipality_id")
SCORE_GROUP_KEY = ("kpi", "municipality_type", "gender", "year")
AREA_KEY = ("municipality_id", "municipality_type")
AREA_YEAR_KEY = (*AREA_KEY, "gender", "year")
# Partition columns of the tables that are updated from revisions.
INDICATOR_YEAR_KEY = ("year", "kpi")

# The subject hierarchy: pillar, theme, aspect.
PILLAR_KEY = ("del",)
THEME_KEY = (*PILLAR_KEY, "tema")
ASPECT_KEY = (*THEME_KEY, "aspekt")

# Area levels. National rows use the county level.
MUNICIPALITY = "K"
COUNTY = "L"
NATION_ID = 0

# Genders.
TOTAL = "T"
WOMEN = "K"
MEN = "M"

# Score directions, as encoded in the catalog's omvand_skala column.
HIGHER_IS_BETTER = 0
LOWER_IS_BETTER = 1

# Swedish collation, which sorts å, ä and ö after z.
SWEDISH = "sv"


@dataclass(frozen=True)
class Rules:
    """The configuration of one edition of the index.

    Attributes:
        first_year, last_year: The period, inclusive.
        levels: The area levels to include.
        lookback_years: The baseline year is this many data years back, counting the latest.
        county_markers: An area whose name contains one of these is the parent of its own county group.
        county_divisor: Any other area's code, divided by this, gives its county group. It also bounds the
            group size, so a group fits in one array or window partition.
        nation_name: The area name used for generated national rows.
        gender_labels: The report label for each gender code.
        collation: The Spark collation, such as ``SWEDISH``, used to sort reports and lists of names.
            If unset, they are sorted by code point.
    """

    first_year: int = 1990
    last_year: int = 2025
    levels: tuple[str, ...] = (COUNTY, MUNICIPALITY)
    lookback_years: int = 6
    county_markers: tuple[str, ...] = ("region", "Region")
    county_divisor: int = 100
    nation_name: str = "Riket"
    gender_labels: tuple[tuple[str, str], ...] = (
        (TOTAL, "Totalt"),
        (WOMEN, "Kvinnor"),
        (MEN, "Män"),
    )
    collation: str | None = None

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The period {self.first_year}-{self.last_year} ends before it starts"
            )
        if self.lookback_years < 1 or self.county_divisor < 1:
            raise ValueError("lookback_years and county_divisor must be at least 1")


DEFAULT_RULES = Rules()
