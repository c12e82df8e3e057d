"""Result CSV: write with a header, read back into typed columns, parse ``{k=v}`` struct text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StructType

# RFC 4180 style: a quote inside a quoted field is doubled.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
NUMERIC = (DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType)
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def write_result_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files under ``path`` (replacing that folder).

    Every part file carries the header; NULL is an empty field, text is quoted
    only when it holds a comma, quote or line break.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The CSV under ``path`` with every column as text."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": c, "type": "string", "nullable": True, "metadata": {}} for c in columns
    ]})
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def _typed(col: Column, dtype) -> Column:
    if isinstance(dtype, NUMERIC):
        text = F.trim(col)
        ok = text.rlike(PLAIN_NUMBER)
        return F.when(ok, text.try_cast(dtype))
    return col.cast(dtype)


def read_result_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read result CSV into ``schema``'s types.

    A numeric field that is empty, ``null`` in any case or not a plain number
    becomes NULL; no row is dropped for a bad field.  Text is unchanged, an
    empty field is NULL.
    """
    raw = read_csv_text(spark, path, schema.fieldNames())
    return raw.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def parse_struct_text(col: Column) -> Column:
    """``{k=v, k=v}`` text as ``map<string,double>``.

    Parts without ``=`` are skipped; values that are not numbers become NULL;
    for a repeated key the last one wins; blank, NULL or ``null`` text gives an
    empty map.
    """
    text = F.trim(col)
    empty = text.isNull() | (text == "") | (F.lower(text) == "null")
    inner = F.regexp_replace(F.regexp_replace(text, r"^\{", ""), r"\}$", "")
    parts = F.filter(F.transform(F.split(inner, ","), lambda p: F.trim(p)), lambda p: F.instr(p, "=") > 0)
    entries = F.transform(parts, lambda p: F.struct(
        F.trim(F.substring_index(p, "=", 1)).alias("key"),
        _typed(F.substr(p, F.instr(p, "=") + 1), DoubleType()).alias("value"),
    ))
    last_wins = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda other: other["key"] == e["key"]
    ))
    return F.when(empty, F.create_map().cast("map<string,double>")).otherwise(F.map_from_entries(last_wins))


def parse_struct_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named text column by its parsed ``map<string,double>``."""
    return df.withColumns({c: parse_struct_text(F.col(c)) for c in columns})
