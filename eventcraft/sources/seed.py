"""The product catalog seed: a hand-maintained CSV file read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRODUCT_SCHEMA = StructType([
    StructField("product_id", StringType()),
    StructField("product_name", StringType()),
    StructField("category", StringType()),
    StructField("brand", StringType()),
    StructField("base_price", DecimalType(10, 2)),
    StructField("is_active", BooleanType()),
    StructField("catalog_updated_at", TimestampNTZType()),
])
# Timestamp text in the seed file.
SEED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_seed_csv(spark: SparkSession, path: str, schema: StructType = PRODUCT_SCHEMA) -> DataFrame:
    """Read the seed with ``schema``; a row that does not fit fails the read (FAILFAST).

    Text is kept exactly (no trimming); an empty unquoted field is NULL and a
    quoted empty field is the empty string; quoted fields may span lines.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", SEED_TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
        .csv(path)
    )
