"""The lakehouse tables: Parquet folders under one root, with declared schemas.

Silver is partitioned by ``obs_date``, the fact by ``date_key``, rejects and
defaulted documents by ``ingest_date``, so a day's load touches only its own
partitions. Tables are read with their declared schema (a partition column keeps
its type and place) and written in declared column order. :func:`register_catalog`
puts the same folders into the session catalog for SQL users.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus import schemas as S

SILVER = "silver"
REJECTS = "rejects"
DEFAULTED = "defaulted"
FACT = "fact"
DATE_DIM = "date_dim"
CITY_DIM = "city_dim"

# Schema and partition columns of each table.
LAYOUT: dict[str, tuple[T.StructType, list[str]]] = {
    SILVER: (S.SILVER, ["obs_date"]),
    REJECTS: (T.StructType([*S.REJECTS.fields, S.INGEST_DATE]), ["ingest_date"]),
    DEFAULTED: (T.StructType([*S.DEFAULTED.fields, S.INGEST_DATE]), ["ingest_date"]),
    FACT: (S.FACT, ["date_key"]),
    DATE_DIM: (S.DATE_DIM, []),
    CITY_DIM: (S.CITY_DIM, []),
}
REPORT_ORDER = [SILVER, REJECTS, FACT, DATE_DIM, CITY_DIM]


@dataclass(frozen=True)
class Lakehouse:
    """Locations of the lakehouse tables under ``root``.

    ``earlier`` names Parquet tables of an earlier warehouse by table. Their rows
    belong to the table as if they had been copied, but are read where they are:
    such a table can be added to, not rewritten. With ``details``, silver also has the
    columns of :data:`stratus.schemas.DETAILS`.
    """

    root: str
    earlier: Mapping[str, str] = field(default_factory=dict)
    details: bool = False

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def schema(self, table: str) -> T.StructType:
        own = LAYOUT[table][0]
        return T.StructType([*own.fields, *S.DETAILS.fields]) if self.details and table == SILVER else own


def create_tables(spark: SparkSession, lake: Lakehouse) -> None:
    """Create every table that does not exist yet, empty; existing ones are kept."""
    for table, (_, parts) in LAYOUT.items():
        spark.createDataFrame([], lake.schema(table)).write.mode("ignore").partitionBy(*parts).parquet(
            lake.path(table)
        )


def read(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    schema = lake.schema(table)
    own = spark.read.schema(schema).parquet(lake.path(table)).select(*schema.names)
    if table not in lake.earlier:
        return own
    return _typed(spark.read.parquet(lake.earlier[table]), schema).unionByName(own)


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``; details that ``df`` lacks are null."""
    lacking = {f.name for f in S.DETAILS.fields} - set(df.columns)
    return df.select(*[(F.lit(None) if f.name in lacking else F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


def _prepared(df: DataFrame, lake: Lakehouse, table: str) -> DataFrame:
    _, parts = LAYOUT[table]
    out = _typed(df, lake.schema(table))
    # Spread large partitions over several tasks (AQE splits skewed ones) while
    # keeping few files per partition value.
    return out.hint("rebalance", *parts) if parts else out


def _only_own_rows(lake: Lakehouse, table: str) -> None:
    if table in lake.earlier:
        raise ValueError(f"{table} holds rows of an earlier warehouse, which are read in place; import them before rewriting it")


def append(df: DataFrame, lake: Lakehouse, table: str) -> None:
    """Add rows to a table; stored rows are never rewritten."""
    _, parts = LAYOUT[table]
    _prepared(df, lake, table).write.mode("append").partitionBy(*parts).parquet(lake.path(table))


def overwrite_partitions(df: DataFrame, lake: Lakehouse, table: str) -> None:
    """Replace exactly the partitions present in ``df``; all others stay untouched."""
    _only_own_rows(lake, table)
    _, parts = LAYOUT[table]
    (
        _prepared(df, lake, table)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(lake.path(table))
    )


def replace_partitions(df: DataFrame, lake: Lakehouse, table: str, values: DataFrame) -> None:
    """The partitions of the one-column frame ``values`` hold exactly the rows of ``df`` afterwards.

    ``df`` may be derived from the table and may lack some of the values, whose
    partitions then end empty: each is overwritten with a file without rows. All
    other partitions stay untouched. The number of values is that of the dates
    that a correction touches.
    """
    _only_own_rows(lake, table)
    _, (part,) = LAYOUT[table]
    staged = _prepared(df, lake, table).checkpoint(eager=True)
    overwrite_partitions(staged, lake, table)
    filled = staged.select(part).distinct().withColumnRenamed(part, "_filled")
    emptied = values.toDF(part).distinct().join(filled, F.col(part).eqNullSafe(F.col("_filled")), "left_anti")
    stored = [c for c in staged.columns if c != part]
    for row in emptied.select(F.col(part).cast("string")).collect():
        folder = f"{lake.path(table)}/{part}={'__HIVE_DEFAULT_PARTITION__' if row[0] is None else row[0]}"
        staged.limit(0).select(*stored).write.mode("overwrite").parquet(folder)


def replace(df: DataFrame, lake: Lakehouse, table: str) -> None:
    """Replace a whole table.

    ``df`` may be derived from the table it replaces: it is checkpointed to the
    shared checkpoint folder first, which cuts the lineage to the old files.
    """
    _only_own_rows(lake, table)
    _, parts = LAYOUT[table]
    staged = _prepared(df, lake, table).checkpoint(eager=True)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *parts
    ).parquet(lake.path(table))


def seed(spark: SparkSession, lake: Lakehouse, tables: dict[str, DataFrame]) -> None:
    """Start a lakehouse with copies of existing tables (such as an earlier warehouse's)."""
    for table, df in tables.items():
        append(df, lake, table)
    create_tables(spark, lake)


def count_rows(spark: SparkSession, lake: Lakehouse, table: str) -> int:
    return read(spark, lake, table).count()


def register_catalog(spark: SparkSession, lake: Lakehouse, database: str) -> None:
    """Declare the tables in the session catalog over their folders, for SQL, with a comment on every column.

    Declaring them again replaces the entries. An entry of the same name that owns
    its data was not made here and is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, (_, parts) in LAYOUT.items():
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and holds data of its own")
            spark.sql(f"DROP TABLE {name}")  # the entry alone; the files of an external table stay
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()} COMMENT '{S.COMMENTS[table][f.name]}'" for f in lake.schema(table).fields)
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{partitioned} LOCATION '{lake.path(table)}'")
        if parts:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def data_dictionary(spark: SparkSession, database: str, tables: Sequence[str]) -> DataFrame:
    """``table_name, column_name, data_type, comment, row_count, null_count`` of published tables, as the catalog has them."""
    parts = []
    for table in tables:
        rows = spark.table(f"{database}.{table}")
        counted = rows.agg(F.count("*").alias("rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"null_{f.name}") for f in rows.schema.fields])
        entries = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.metadata["comment"]).alias("comment"), F.col("rows").alias("row_count"), F.col(f"null_{f.name}").alias("null_count"),
            )
            for f in rows.schema.fields
        ]
        parts.append(counted.select(F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, parts)
