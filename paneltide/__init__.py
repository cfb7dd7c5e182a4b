"""paneltide: Spark-native analytics for entity-by-period emissions panels.

The library profiles and cleans raw panel tables, moves rows between CSV
files, JSON message topics and result tables, summarises each entity,
groups entities into ordered CO2 tiers with k-means, scores those tiers and
serves ranked reports.  Every operator is a ``DataFrame -> DataFrame``
function, so the same code runs over a whole table or over each
Structured Streaming micro-batch.
"""

from paneltide.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
