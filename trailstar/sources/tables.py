"""Reading raw tables with their declared schemas."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailstar.schemas import RAW_SCHEMAS
from trailstar.session import configure


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with the declared type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    The stored schema comes from the Parquet footers only (no data is scanned), so the check
    is cheap; the read itself uses the declared schema so column pruning and filter pushdown
    reach the scan.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(base_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


class RawTables:
    """Lazy accessor for the raw tables below one folder: ``raw.treasure_log`` etc."""

    def __init__(self, spark: SparkSession, base_dir: str, verify: bool = True):
        self.spark = spark
        configure(spark)
        self.base_dir = base_dir
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name, self.verify)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def source_query(spark: SparkSession, sql: str, views: dict[str, DataFrame],
                 parameters: dict | None = None) -> DataFrame:
    """Use a SQL statement over named DataFrames as a relation.

    One statement can span tables from different sources, such as raw tables and the warehouse.
    ``parameters`` are values for markers like ``:since``; they are never read as SQL.
    """
    names = {name: f"{name}_{uuid.uuid4().hex[:8]}" for name in views}
    for name, df in views.items():
        df.createOrReplaceTempView(names[name])
    try:
        # The views get names of their own, so that other statements of the session keep theirs.
        own = re.sub(r"\b(%s)\b" % "|".join(map(re.escape, names)), lambda m: names[m[1]], sql)
        return spark.sql(own, args=parameters or {})
    finally:
        for view in names.values():
            spark.catalog.dropTempView(view)


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: list[str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Read chosen columns of a database table, split into ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load().select(*columns)
