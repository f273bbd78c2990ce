"""Appending rows to tables outside the warehouse folder: catalog tables and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_rows(df: DataFrame, table: str) -> None:
    """Append `df` to catalog table `table`, matching columns by name.

    The table is created from `df` on first use. Columns are selected in the
    table's order first, so a batch whose columns come in another order still
    lands in the right columns.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df = df.select(*spark.table(table).columns)
    df.write.mode("append").saveAsTable(table)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append `df` to a table of a relational database, matching columns by name.

    Spark writes each partition over its own connection, in parallel; the
    target table's column names must match the DataFrame's.
    """
    df.write.jdbc(url, table, mode="append", properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
