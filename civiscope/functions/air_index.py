"""Composite air quality index (AQI), defined as the maximum pollutant sub-index."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, when

from civiscope.rules import SUB_INDEX_FACTORS


def _compute_sub_indexes(concentrations: Mapping[str, Column]) -> dict[str, Column]:
    return {
        name: concentrations[name] * factor
        for name, factor in SUB_INDEX_FACTORS.items()
    }


def composite_index(concentrations: Mapping[str, Column]) -> Column:
    """Return the maximum sub-index for the pollutant concentrations, truncated toward zero."""
    return greatest(*_compute_sub_indexes(concentrations).values()).try_cast("bigint")


def dominant_pollutant(concentrations: Mapping[str, Column]) -> Column:
    """Return the name of the pollutant with the highest sub-index."""
    sub_indexes = _compute_sub_indexes(concentrations)
    max_index = greatest(*sub_indexes.values())
    return coalesce(
        *(when(index == max_index, name) for name, index in sub_indexes.items())
    )
