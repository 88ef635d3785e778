"""Connected components of links between rows, with tables written along the way."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import components as core
from .tables import stored


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (``a``, ``b``): ``id`` and ``component``, the smallest id it reaches."""
    return core.components(links, stored)
