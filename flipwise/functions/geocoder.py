"""Reading stored geocoder responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEIGHBOURHOOD_TYPE = "sublocality"


def neighbourhood_from_components(components: Column, wanted: str = NEIGHBOURHOOD_TYPE) -> Column:
    """``long_name`` of the last component typed ``wanted``, else of the first
    component; NULL for a NULL or empty component list."""
    typed = F.filter(components, lambda c: F.coalesce(F.array_contains(c["types"], F.lit(wanted)), F.lit(False)))
    last_typed = F.try_element_at(typed, F.lit(-1))["long_name"]
    first = F.try_element_at(components, F.lit(1))["long_name"]
    return F.when(F.size(typed) > 0, last_typed).otherwise(first)
