"""Helpers of the corpus operators: intermediate tables, carried columns and values that are computed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from eventcraft.session import written as stored

__all__ = ["column", "extended", "let", "packed", "stored", "unpacked"]


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def extended(schema: StructType, **new: DataType) -> StructType:
    """``schema`` with further columns at its end."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in new.items())])


def packed(docs: DataFrame) -> DataFrame:
    """``text`` beside one struct with every other column, so that no result column can clash with them."""
    others = [column(c) for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("others"), "text")


def unpacked(df: DataFrame, columns: list[str], *more: str) -> DataFrame:
    """The named document columns of a frame made by :func:`packed`, in their order, and ``more`` columns beside them."""
    return df.select(*[
        F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns
    ], *more)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
