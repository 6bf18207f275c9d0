"""Silver: typed pass-through views of Bronze and of the external FX table.

Nothing is filtered, added or deduplicated here; nulls stay (the macro view
keeps missing values, the FX view keeps imputed and repeated rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_prices(raw_prices: DataFrame) -> DataFrame:
    """Bronze prices without the load timestamp; measures stay doubles."""
    return raw_prices.select(
        F.col("ticker").cast("string").alias("ticker"),
        F.col("fecha").cast("date").alias("fecha"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("long").alias("volume"),
    )


def stg_macro(raw_macro: DataFrame) -> DataFrame:
    """Bronze macro observations without the load timestamp; null values kept."""
    return raw_macro.select(
        F.col("series_id").cast("string").alias("series_id"),
        F.col("fecha").cast("date").alias("fecha"),
        F.col("valor").cast("double").alias("valor"),
    )


def stg_fx_rates(exchange_rates: DataFrame) -> DataFrame:
    """The six exchange-rate columns, typed; imputed rows included."""
    return exchange_rates.select(
        F.col("fecha").cast("date").alias("fecha"),
        F.col("casa").cast("string").alias("casa"),
        F.col("compra").cast("double").alias("compra"),
        F.col("venta").cast("double").alias("venta"),
        F.col("brecha_pct").cast("double").alias("brecha_pct"),
        F.col("imputado").cast("boolean").alias("imputado"),
    )
