"""Table readers under declared schemas.

A table lives at ``{source}/{name}.parquet`` (a file or a folder of files).
``read_table`` reads it with its declared schema.  ``check_schema`` compares
the stored Parquet schema (file footers only) with the declaration and fails
with the table and column named, instead of letting types drift silently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealerpulse.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, source: str, name: str, workers: int = 16) -> None:
    """Compare every stored file's own schema with the declared one; only file footers are read."""
    files = spark.read.parquet(table_path(source, name)).inputFiles()
    with ThreadPoolExecutor(workers) as pool:
        for stored in pool.map(lambda file: spark.read.parquet(file).schema, files):
            _compare_schema(stored, name)


def _compare_schema(stored: StructType, name: str) -> None:
    declared = TABLES[name]
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    extra = [f for f in stored_types if f not in declared.fieldNames()]
    if extra:
        raise SchemaMismatch(f"table {name}: column {extra[0]} is not declared")


def read_table(spark: SparkSession, source: str, name: str, check: bool = False) -> DataFrame:
    """Read one input table with its declared schema (optionally verified first)."""
    if check:
        check_schema(spark, source, name)
    return spark.read.schema(TABLES[name]).parquet(table_path(source, name))


@dataclass
class SalesTables:
    """The sales inputs of a KPI run."""

    lines: DataFrame
    monthly: DataFrame
    dealers: DataFrame
    categories: DataFrame
    orders: DataFrame | None = None
    lines_deduplicated: bool = False


def validated_lines(spark: SparkSession, validated_root: str) -> DataFrame:
    """Every invoice line once, from the load validation's output below ``validated_root``.

    Lines are stored by status and ``invoice_month``, so date windows prune whole month folders.  Quarantined
    lines (a small share) are read too, because KPIs still count their customers and invoices.
    """
    lines = spark.read.parquet(f"{validated_root.rstrip('/')}/lines")
    return lines.select(*TABLES["invoice_lines"].fieldNames(), F.col("invoice_month").cast("date").alias("invoice_month"))


def load_sales_tables(spark: SparkSession, source: str, check: bool = False,
                      validated_root: str | None = None) -> SalesTables:
    """The sales inputs under ``source``.

    With ``validated_root`` (the folder the load validation wrote), the KPIs
    read its de-duplicated lines instead of the raw ones, skip their own
    de-duplication and prune month folders.
    """
    if validated_root is None:
        lines = read_table(spark, source, "invoice_lines", check)
    else:
        lines = validated_lines(spark, validated_root)
    return SalesTables(
        lines=lines,
        lines_deduplicated=validated_root is not None,
        monthly=read_table(spark, source, "dealer_month", check),
        dealers=read_table(spark, source, "dealer_master", check),
        categories=read_table(spark, source, "categories", check),
        orders=read_table(spark, source, "purchase_orders", check),
    )


def scan_sales_tables(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Invoice lines, monthly actuals and the dealer master, verified against their schemas.

    Rows are returned exactly as stored, re-sent copies included.
    """
    return (
        read_table(spark, source, "invoice_lines", check=True),
        read_table(spark, source, "dealer_month", check=True),
        read_table(spark, source, "dealer_master", check=True),
    )
