"""Names, thresholds and defaults shared by every operator.

A frozen ``PanelSpec`` describes one entity-by-period table: which columns
identify an entity, which column is the period, which columns are measures
and which measures feed the clustering.  The defaults describe the CO2
emissions panel.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven panel columns, in stored order.
PANEL_COLUMNS = ("country", "year", "iso_code", "population", "gdp", "co2", "co2_per_capita")

# The four numeric measures of the panel.
MEASURES = ("population", "gdp", "co2", "co2_per_capita")

# Clustering features: mean CO2, mean CO2 per person and mean population.
FEATURES = ("avg_co2", "avg_co2_per_capita", "avg_population")

# The ten columns of an entity profile, in output order.
PROFILE_COLUMNS = (
    "country", "iso_code", "avg_co2", "avg_co2_per_capita", "avg_gdp", "avg_population",
    "data_points", "first_year", "last_year", "avg_co2_recent",
)

# Codes that mark an entity without a real code: the text NaN, bare or quoted.
INVALID_CODES = ("NaN", '"NaN"')

# Tier names for clusters 0, 1 and 2; other clusters are named tier_<n>.
TIER_NAMES = ("Low", "Mid", "High")

# Cells of the raw wide file that mean "missing", matched exactly and case-sensitively.
RAW_MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan",
    "null", "NULL", "None", "#N/A", "#NA", "<NA>",
)

# Default topic that carries panel rows as JSON messages.
DEFAULT_TOPIC = "emissions-topic"


@dataclass(frozen=True)
class PanelSpec:
    """Describes an entity-by-period panel and the clustering thresholds."""

    entity: tuple[str, ...] = ("country", "iso_code")
    name: str = "country"
    code: str = "iso_code"
    period: str = "year"
    measures: tuple[str, ...] = MEASURES
    features: tuple[str, ...] = FEATURES
    recent_measure: str = "co2"
    recent_since: int = 2010
    min_points: int = 5
    k: int = 3
    seed: int = 42
    max_iter: int = 100
    tier_names: tuple[str, ...] = TIER_NAMES
    invalid_codes: tuple[str, ...] = INVALID_CODES


DEFAULT_SPEC = PanelSpec()
