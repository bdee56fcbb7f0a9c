"""Published tables in layer namespaces (bronze, silver, marts, gold, ...).

Each layer is a catalog database and each table a Parquet table in it.  A table
has two folders, ``a`` and ``b``.  Publishing writes the new contents to the one
that is not in use and repoints the table only after that write succeeded, so
readers never see a half-written table and a table can be rebuilt from a query
that reads it.  Whoever publishes next, in this process or another, writes over
the older folder, so replaced copies never pile up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

# Event and session ids are long random texts, which take half the space of Spark's default this way.
COMPRESSION = "zstd"
# Tables with fewer rows are gathered by their partitions whenever they are written, so that small tables have few files.
LARGE_ROWS = 1_000_000
# Independent tables written at the same time.
WRITERS = 4
# Partitions that a task writes side by side.  Only a task with rows for more of them sorts its other rows, which may spill.
OPEN_PARTITIONS = 8
LAYERS = ("raw", "bronze", "silver", "marts", "gold", "seeds", "snapshots")


def is_large(table: DataFrame | None) -> bool:
    return table is not None and table.count() >= LARGE_ROWS


def for_each_table(write: Callable[[str], object], tables: Iterable[str]) -> None:
    """Call ``write`` for several tables at once, so that small tables don't wait for each other's tasks."""
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables))


class Warehouse:
    """Tables under ``root``, registered in the session catalog.

    ``prefix`` is prepended to each layer's database name; it lets several
    independent warehouses live in one session (e.g. a replay next to the
    production build).  Only one job may publish a table at a time.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        spark.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._replaced: dict[str, StructType] = {}  # older folder of each table published here -> schema

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    @classmethod
    def isolated(cls, spark: SparkSession, root: str, label: str) -> "Warehouse":
        """A warehouse whose databases carry a unique prefix, so it shares nothing with others in the session."""
        return cls(spark, root, prefix=f"{label}_{uuid.uuid4().hex[:8]}_")

    def ensure_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Create the layer databases if absent; existing ones and their tables are left alone."""
        for layer in layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
            )

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def stored_at(self, layer: str, table: str) -> str:
        """The folder that holds a table's rows, or will hold its first ones."""
        if not self.exists(layer, table):
            return f"{self.location(layer, table)}/a"
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}")
        return details.where("col_name = 'Location'").first()["data_type"]

    def _write(self, df: DataFrame, folder: str, used: str | None, partition_by: Sequence[str], in_place: bool = False) -> str:
        """Write ``df`` to that one of a table's two folders which is not ``used``, over what it held before.

        Rows are gathered by the partition columns before they are written, so
        a partition gets a few files of even size rather than one from each task.
        With ``in_place`` they are written where they are.
        """
        in_a = used is not None and f"/{folder.rsplit('/', 1)[-1]}/a" in used
        path, other = (f"{folder}/b", f"{folder}/a") if in_a else (f"{folder}/a", f"{folder}/b")
        writer = (df.hint("rebalance", *partition_by) if partition_by and not in_place else df).write.mode("overwrite").option(
            "compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._replaced.pop(path, None)
        if used:
            self._replaced[other] = df.schema
        return path

    def publish(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (),
                laid_out: DataFrame | None = None) -> DataFrame:
        """Replace ``layer.table`` with ``df`` once it is fully written; return the published table.

        ``laid_out`` names the source of rows that lie together by
        ``partition_by`` already, such as a table with the same partitions.  If
        it is large, they are written where they are, which saves a shuffle.
        """
        self.ensure_layers([layer])
        used = self.stored_at(layer, table) if self.exists(layer, table) else None
        path = self._write(df, self.location(layer, table), used, partition_by, bool(partition_by) and is_large(laid_out))
        self.point(layer, table, path, df.schema, partition_by)
        return self.table(layer, table).select(*df.columns)

    def publish_split(self, df: DataFrame, layer: str, by: str, tables: Mapping[str, tuple[str, Sequence[str]]],
                      partition_by: Sequence[str] = (), in_place: bool = False) -> None:
        """Publish several tables of one layer from a single write of ``df``.

        ``tables`` gives, for each value of the column ``by``, the table that
        takes the rows with it, and the columns of that table.  With ``in_place``
        the rows are not gathered by their partitions first.
        """
        self.ensure_layers([layer])
        names = [name for name, _ in tables.values()]
        used = self.stored_at(layer, names[0]) if self.exists(layer, names[0]) else None
        path = self._write(df, self.location(layer, "-".join(names)), used, [by, *partition_by], in_place)
        for value, (name, columns) in tables.items():
            self.point(layer, name, f"{path}/{by}={value}", StructType([df.schema[c] for c in columns]), partition_by)

    def share(self, layer: str, table: str, df: DataFrame, stored_as: tuple[str, str], partition_by: Sequence[str] = ()) -> None:
        """Let ``layer.table`` read ``df`` from the files of the table ``stored_as``, which hold all its rows and columns.

        Share again whenever that table is published.  Folders that the table had of its own count as replaced.
        """
        self.ensure_layers([layer])
        if self.exists(layer, table) and f"/{layer}/{table}/" in self.stored_at(layer, table):
            self._replaced |= {f"{self.location(layer, table)}/{folder}": df.schema for folder in "ab"}
        self.point(layer, table, self.stored_at(*stored_as), df.schema, partition_by)

    def replace_partitions(self, df: DataFrame, layer: str, table: str, by: str, emptied: Iterable = (),
                           laid_out: DataFrame | None = None) -> None:
        """Replace the partitions that ``df`` has rows for, and empty those in ``emptied``; all others keep their files.

        A stopped call may leave some partitions replaced and others not.
        """
        name = self.name(layer, table)
        ((df if is_large(laid_out) else df.hint("rebalance", by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", COMPRESSION).partitionBy(by).parquet(self.stored_at(layer, table)))
        for value in emptied:
            rows = self.spark.createDataFrame([], StructType([c for c in self.table(layer, table).schema if c.name != by]))
            self.spark.sql(f"INSERT OVERWRITE {name} PARTITION (`{by}` = '{value}') SELECT * FROM {{rows}}", rows=rows)
        self.spark.catalog.refreshTable(name)

    def clear_replaced(self) -> list[str]:
        """Empty the older folders of all tables published by this object; return them.

        Call it when no query reads the replaced copies any more.
        """
        cleared = list(self._replaced)
        for path, schema in self._replaced.items():
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        self._replaced.clear()
        return cleared

    def point(self, layer: str, table: str, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
        """Let ``layer.table`` name the Parquet files in ``path``."""
        name = self.name(layer, table)
        if self.exists(layer, table):
            if set(self.table(layer, table).columns) == set(schema.names):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        schema = StructType([StructField(c.name, c.dataType) for c in schema])
        parted = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {parted} LOCATION '{path}'")
