"""Vendor price bars: scans, completeness, normalisation, validation, dedupe.

A bar lands once per delivery: the same (ticker, date) arrives many times as
later fetches repeat or revise it, and whole rows repeat when a fetch landed
twice.  Everything here is a native expression or a shuffle on the full
(ticker, fecha) key, so one hot ticker spreads over all reducers.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.parsing import (
    BAR_MEASURES,
    PRICE_MEASURES,
    bar_date,
    is_complete_bar,
    is_present,
    truncated_volume,
)

_PERIOD = re.compile(r"^(\d+)(d|mo|y)$")


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def period_start(as_of: dt.date | str, period: str) -> dt.date:
    """First day *after* ``as_of`` minus ``period`` (``Nd``, ``Nmo`` or ``Ny``).

    The window is ``as_of - period < date <= as_of`` in calendar terms, so
    ``5d`` before 2026-06-30 covers 2026-06-26 through 2026-06-30.
    """
    as_of = _as_date(as_of)
    match = _PERIOD.match(period)
    if not match:
        raise ValueError(f"period must look like 5d, 3mo or 1y, not {period!r}")
    n, unit = int(match.group(1)), match.group(2)
    if unit == "d":
        cutoff = as_of - dt.timedelta(days=n)
    else:
        months = n if unit == "mo" else 12 * n
        y, m = divmod(as_of.month - 1 - months, 12)
        year, month = as_of.year + y, m + 1
        # Clamp the day to the target month's length (Mar 31 - 1mo -> Feb 28/29).
        next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
        last_day = (next_month - dt.timedelta(days=1)).day
        cutoff = dt.date(year, month, min(as_of.day, last_day))
    return cutoff + dt.timedelta(days=1)


def price_history_scan(
    bars: DataFrame, tickers: Iterable[str], as_of: dt.date | str, period: str = "5d"
) -> DataFrame:
    """Landed bars of ``tickers`` whose own date lies in the trailing period.

    Every delivery is kept (repeats, revisions and incomplete bars alike); a
    ticker without bars simply contributes nothing.  The ticker list becomes an
    ``IN`` filter and the period a text range, as ISO dates sort as text; both
    are pushed into the Parquet scan.
    """
    start, end = period_start(as_of, period), _as_date(as_of)
    day = bar_date("bar_ts")
    landed = F.col("bar_ts").between(start.isoformat(), (end + dt.timedelta(days=1)).isoformat())
    return bars.where(F.col("ticker").isin(list(tickers)) & landed).where((day >= F.lit(start)) & (day <= F.lit(end)))


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Bars whose five measures are all present (non-null, not NaN)."""
    return bars.where(is_complete_bar())


def skipped_bar_counts(bars: DataFrame) -> DataFrame:
    """Incomplete bars per (ticker, date): the skip log of a load."""
    return (
        bars.where(~is_complete_bar())
        .groupBy("ticker", bar_date("bar_ts").alias("fecha"))
        .agg(F.count(F.lit(1)).alias("skipped"))
    )


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Complete bars in price-observation shape: the bar's own calendar date
    and volume truncated toward zero to an integer."""
    return drop_incomplete_bars(bars).select(
        "ticker",
        bar_date("bar_ts").alias("fecha"),
        *PRICE_MEASURES,
        truncated_volume("volume").alias("volume"),
        "fetch_id",
        "fetched_at",
    )


def bar_failure_reason() -> Column:
    """Why a landed bar breaks the price-observation rules, or null.

    First match wins: ``missing`` (ticker or a measure null, or no valid date
    before the first space of ``bar_ts``), ``nan_price`` (an OHLC value is
    NaN), ``bad_volume`` (volume NaN or infinite).  No sign, range or
    high-versus-low rule applies.
    """
    required = [F.col("ticker"), *[F.col(m) for m in BAR_MEASURES]]
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    missing = missing | bar_date("bar_ts").isNull()
    nan_price = F.lit(False)
    for m in PRICE_MEASURES:
        nan_price = nan_price | F.isnan(m)
    volume = F.col("volume")
    bad_volume = F.isnan(volume) | (F.abs(volume) == F.lit(float("inf")))
    return (
        F.when(missing, F.lit("missing"))
        .when(nan_price, F.lit("nan_price"))
        .when(bad_volume, F.lit("bad_volume"))
    )


def validate_prices(bars: DataFrame) -> DataFrame:
    """One row per failing bar: fetch_id, ticker, bar_ts and the reason."""
    return (
        bars.select("fetch_id", "ticker", "bar_ts", bar_failure_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def split_valid_bars(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid bars, rejected bars with a ``reason`` column) for split mode."""
    tagged = bars.withColumn("reason", bar_failure_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def write_split(bars: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Split mode: write the valid bars and, separately, the rejected bars
    with their reason (each folder written once; a failure leaves no
    ``_SUCCESS`` marker)."""
    valid, rejected = split_valid_bars(bars)
    valid.write.mode("errorifexists").parquet(valid_path)
    rejected.write.mode("errorifexists").parquet(rejected_path)


def strict_bars(bars: DataFrame) -> DataFrame:
    """Pass bars through, failing the running job at the first invalid bar.

    The check is a filter inside the same scan that feeds the write, so strict
    validation costs no extra pass over the data; the failed job publishes
    nothing and the previous table version stays current.
    """
    reason = bar_failure_reason()
    message = F.concat(
        F.lit("invalid price bar ("), reason, F.lit("): ticker="),
        F.coalesce(F.col("ticker"), F.lit("null")), F.lit(" bar_ts="), F.coalesce(F.col("bar_ts"), F.lit("null")),
    )
    return bars.where(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def bar_batch_dedupe(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, fecha) among complete bars; the latest delivery
    (greatest fetched_at, then fetch_id) wins.

    ``deliveries`` counts the key's complete bars, exact repeats included, and
    ``revised`` flags keys whose bars carry more than one close or volume.
    A single aggregation: partial aggregates run before the shuffle, which is
    hashed on the full (ticker, fecha) key, so a hot ticker is spread out.
    """
    complete = drop_incomplete_bars(bars).withColumn("fecha", bar_date("bar_ts"))
    winner = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("fetch_id"),
            *[F.col(m) for m in PRICE_MEASURES],
            truncated_volume("volume").alias("volume"),
        )
    )
    agg = complete.groupBy("ticker", "fecha").agg(
        winner.alias("w"),
        F.count(F.lit(1)).alias("deliveries"),
        ((F.min("close") != F.max("close")) | (F.min("volume") != F.max("volume"))).alias("revised"),
    )
    return agg.select(
        "ticker",
        "fecha",
        *[F.col(f"w.{m}").alias(m) for m in PRICE_MEASURES],
        F.col("w.volume").alias("volume"),
        F.col("w.fetch_id").alias("fetch_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        "deliveries",
        "revised",
    )


__all__ = [
    "bar_batch_dedupe",
    "bar_failure_reason",
    "drop_incomplete_bars",
    "is_present",
    "normalize_bars",
    "period_start",
    "price_history_scan",
    "skipped_bar_counts",
    "split_valid_bars",
    "strict_bars",
    "write_split",
    "validate_prices",
]
