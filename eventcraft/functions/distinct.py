"""Counting different values of long texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_distinct_ids(text: Column) -> Column:
    """Number of different non-NULL ids, for ids that are long random texts.

    Spark shuffles every different value.  128 bits of a SHA-256 hash take less
    than half the space of such an id and tell ids apart just as well.
    """
    return F.countDistinct(F.substring(F.unhex(F.sha2(text, 256)), 1, 16))
