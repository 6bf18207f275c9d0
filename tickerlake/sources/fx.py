"""Checked, read-only scan of the exchange-rate table owned by another system.

The six required columns are checked against the source's schema (file
footers only) before any row is read; a missing column, or one whose type
cannot convert to the declared type, fails the scan.  Nothing here writes to
the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.sources.tables import EXCHANGE_RATES


class SourceSchemaError(ValueError):
    """The external table lacks a required column or has an unusable type."""


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Source types accepted for each declared type (they cast without loss of
# meaning; text dates must be ISO and are cast strictly).
_CONVERTIBLE = {
    T.DateType: (T.DateType, T.TimestampType, T.TimestampNTZType, T.StringType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.DoubleType: _NUMERIC,
    T.BooleanType: (T.BooleanType,),
}


def check_columns(source_schema: T.StructType, required: T.StructType = EXCHANGE_RATES) -> None:
    """Raise ``SourceSchemaError`` unless every required column is present
    with a convertible type."""
    present = {f.name: f.dataType for f in source_schema.fields}
    problems = []
    for field in required.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
            continue
        allowed = _CONVERTIBLE[type(field.dataType)]
        if not isinstance(present[field.name], allowed):
            problems.append(
                f"column {field.name} has type {present[field.name].simpleString()}, "
                f"which does not convert to {field.dataType.simpleString()}"
            )
    if problems:
        raise SourceSchemaError("; ".join(problems))


def scan_external_fx(source: DataFrame, required: T.StructType = EXCHANGE_RATES) -> DataFrame:
    """The required columns of ``source``, typed, after the schema check.
    Rows, repeats and nulls pass through unchanged."""
    check_columns(source.schema, required)
    return source.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in required.fields])


def read_external_fx(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Open the external table at ``path`` (its own schema), check it and
    return the typed scan."""
    return scan_external_fx(spark.read.format(fmt).load(path))
