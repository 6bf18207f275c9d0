"""Serving shapes: latest views, the FX record, the dashboard document,
history queries, and the request log answered in bulk.

The request log is heavily skewed (one ticker takes close to half of the
requests), so nothing here groups or joins requests against a key's full
history.  Lookups against per-key tables that are unique on their join key
are many-to-one; adaptive execution broadcasts such a table when it is small
and otherwise splits the skewed side of the shuffle join (skew-join
handling).  Range questions are turned into equi-joins on (key, day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.parsing import utc_date

# Rows produced by ``explode`` have no size bound Catalyst can see (its
# estimate barely grows), so a join against them could be planned as a
# broadcast of millions of rows.  Such joins are pinned to sort-merge.
SHUFFLE_JOIN = "merge"

PRICE_ROUTE = "prices"
MACRO_ROUTE = "macro"


# ---------------------------------------------------------------- latest views
def latest_prices(overview: DataFrame) -> DataFrame:
    """Price rows of the overview, sorted by ticker (binary order)."""
    return (
        overview.where(F.col("metric_type") == "price")
        .select(
            F.col("metric_key").alias("ticker"),
            F.col("metric_label").alias("display_name"),
            "fecha",
            F.col("value").alias("close"),
            "unit",
        )
        .orderBy("ticker")
    )


def latest_macro(overview: DataFrame) -> DataFrame:
    """Macro rows of the overview, sorted by series id (binary order)."""
    return (
        overview.where(F.col("metric_type") == "macro")
        .select(
            F.col("metric_key").alias("series_id"),
            F.col("metric_label").alias("display_name"),
            "fecha",
            F.col("value").alias("valor"),
            "unit",
        )
        .orderBy("series_id")
    )


def _fx_fields(fx_rows: DataFrame):
    is_fx = F.col("metric_type") == "fx"
    point = F.struct(F.col("fecha"), F.col("value"))
    oficial = F.max(F.when(is_fx & (F.col("metric_key") == "oficial"), point))
    binance = F.max(F.when(is_fx & (F.col("metric_key") == "binance"), point))
    gap = F.max(F.when(is_fx & (F.col("metric_key") == "binance"), F.col("secondary_value")))
    return oficial, binance, gap


def latest_fx(fx_rows: DataFrame) -> DataFrame:
    """Exactly one row: the ``oficial`` and ``binance`` rates, each with its
    own date, and the binance row's gap.  A missing house is null; other
    houses are ignored.  A global aggregate, so empty input still gives a row.
    """
    oficial, binance, gap = _fx_fields(fx_rows)
    return fx_rows.agg(oficial.alias("oficial"), binance.alias("binance"), gap.alias("brecha_pct"))


def overview_document(overview: DataFrame) -> DataFrame:
    """One nested record for the dashboard: sorted price and macro lists
    (empty, never null) and the FX record, from one aggregate over the
    overview.  Its size is bounded by the number of tickers and series, not by
    history length; the long overview is the form that scales further."""
    price = F.struct(
        F.col("metric_key").alias("ticker"),
        F.col("metric_label").alias("display_name"),
        "fecha",
        F.col("value").alias("close"),
        "unit",
    )
    macro = F.struct(
        F.col("metric_key").alias("series_id"),
        F.col("metric_label").alias("display_name"),
        "fecha",
        F.col("value").alias("valor"),
        "unit",
    )
    oficial, binance, gap = _fx_fields(overview)
    return overview.agg(
        F.array_sort(F.collect_list(F.when(F.col("metric_type") == "price", price))).alias("prices"),
        F.array_sort(F.collect_list(F.when(F.col("metric_type") == "macro", macro))).alias("macro"),
        F.struct(oficial.alias("oficial"), binance.alias("binance"), gap.alias("brecha_pct")).alias("fx"),
    )


# ---------------------------------------------------------------- history
def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def price_series(fct_prices: DataFrame, ticker: str, desde=None, hasta=None) -> DataFrame:
    """One ticker's OHLCV history, oldest first; each bound is optional and
    inclusive.  The ticker and bounds are pushed into the scan."""
    rows = fct_prices.where(F.col("ticker") == F.lit(ticker))
    desde, hasta = _as_date(desde), _as_date(hasta)
    if desde is not None:
        rows = rows.where(F.col("fecha") >= F.lit(desde))
    if hasta is not None:
        rows = rows.where(F.col("fecha") <= F.lit(hasta))
    return rows.select("ticker", "fecha", "open", "high", "low", "close", "volume").orderBy("fecha")


def macro_series(fct_macro: DataFrame, series_id: str) -> DataFrame:
    """One indicator's full history, oldest first, missing values kept."""
    return (
        fct_macro.where(F.col("series_id") == F.lit(series_id))
        .select("series_id", "fecha", "valor")
        .orderBy("fecha")
    )


def first_tickers(stg_prices: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest observed tickers in binary order (a top-k, not a
    full sort)."""
    return stg_prices.select("ticker").distinct().orderBy("ticker").limit(n)


def chart_series(chosen: DataFrame, fct_prices: DataFrame) -> DataFrame:
    """Close history of the ``chosen`` tickers (ticker, display_name), by
    ticker then date.  ``chosen`` is a top-n list, so it is broadcast."""
    return (
        fct_prices.select("ticker", "fecha", "close")
        .join(F.broadcast(chosen), "ticker", "inner")
        .select("ticker", "display_name", "fecha", "close")
        .orderBy("ticker", "fecha")
    )


# ---------------------------------------------------------------- requests
def price_spans(stg_prices: DataFrame) -> DataFrame:
    """Per ticker: first and last date and number of rows (one row per key)."""
    return stg_prices.groupBy("ticker").agg(
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"), F.count(F.lit(1)).alias("n_rows")
    )


def price_calendar(stg_prices: DataFrame, spans: DataFrame) -> DataFrame:
    """Every calendar day of every ticker's span with ``through`` (rows up to
    and including the day) and ``before`` (rows strictly before it).

    The running count is a window per ticker, whose size is bounded by the
    calendar (one row per day), not by how often the ticker is requested.
    """
    days = spans.select("ticker", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    present = stg_prices.select("ticker", F.col("fecha").alias("day"), F.lit(1).alias("present"))
    marked = days.join(present.hint(SHUFFLE_JOIN), ["ticker", "day"], "left").fillna(0, ["present"])
    by_day = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("present").over(by_day)
    return marked.withColumn("through", running).withColumn("before", F.col("through") - F.col("present"))


def _clamped_bounds(requests_with_spans: DataFrame) -> DataFrame:
    lo = F.greatest(F.coalesce(F.col("desde"), F.col("first_day")), F.col("first_day"))
    hi = F.least(F.coalesce(F.col("hasta"), F.col("last_day")), F.col("last_day"))
    return requests_with_spans.withColumn("lo", lo).withColumn("hi", hi)


def ticker_lookup(requests: DataFrame, stg_prices: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """For each ``prices`` request: rows served within its optional inclusive
    bounds, and ``ok`` / ``empty`` (known ticker, nothing in range) /
    ``not_found`` (ticker absent from the price table).  ``carry`` names
    further request columns to keep.

    rows = through(hi) - before(lo) in the running-count calendar.  A bound at
    or beyond the ticker's span needs no calendar: up to the last day lie all
    of its rows, and before the first day none.  So only bounds inside the
    span become probes, (ticker, day), answered by one equi-join and summed
    per request; the many requests without bounds for a popular ticker never
    meet on one key.
    """
    spans = price_spans(stg_prices)
    calendar = price_calendar(stg_prices, spans).select("ticker", "day", "through", "before")
    req = requests.where(F.col("route") == PRICE_ROUTE).select("request_id", "path_key", "desde", "hasta", *carry)
    bounded = _clamped_bounds(req.join(spans, req["path_key"] == spans["ticker"], "left"))
    answerable = F.col("ticker").isNotNull() & (F.col("lo") <= F.col("hi"))
    upper, lower = F.col("hi") < F.col("last_day"), F.col("lo") > F.col("first_day")
    bounds = F.array(
        F.when(upper, F.struct(F.lit(True).alias("upper"), F.col("hi").alias("day"))),
        F.when(lower, F.struct(F.lit(False).alias("upper"), F.col("lo").alias("day"))),
    )
    probes = (
        bounded.where(answerable & (upper | lower))
        .select("request_id", "ticker", F.explode(F.array_compact(bounds)).alias("p"))
        .select("request_id", "ticker", F.col("p.upper").alias("upper"), F.col("p.day").alias("day"))
    )
    counted = (
        probes.join(calendar.hint(SHUFFLE_JOIN), ["ticker", "day"], "inner")
        .groupBy("request_id")
        .agg(F.sum(F.when(F.col("upper"), F.col("through")).otherwise(-F.col("before"))).alias("n"))
    )
    looked = bounded.join(counted, "request_id", "left")
    known = F.col("ticker").isNotNull()
    all_rows = F.when(upper, F.lit(0)).otherwise(F.col("n_rows"))
    rows = F.when(answerable, all_rows + F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return looked.select(
        "request_id",
        "path_key",
        F.when(~known, F.lit("not_found")).when(rows == 0, F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
        rows.alias("rows"),
        *carry,
    )


def series_lookup(requests: DataFrame, stg_macro: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """For each ``macro`` request: how many observations the series has
    (missing values included) and ``ok`` or ``not_found``.  ``carry`` names
    further request columns to keep."""
    counts = stg_macro.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"))
    req = requests.where(F.col("route") == MACRO_ROUTE).select("request_id", "path_key", *carry)
    joined = req.join(counts, req["path_key"] == counts["series_id"], "left")
    rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return joined.select(
        "request_id",
        "path_key",
        F.when(rows == 0, F.lit("not_found")).otherwise(F.lit("ok")).alias("status"),
        rows.alias("rows"),
        *carry,
    )


def request_status_report(requests: DataFrame, stg_prices: DataFrame, stg_macro: DataFrame) -> DataFrame:
    """Requests per UTC day, route and outcome, with the rows served."""
    dated = requests.withColumn("day", utc_date("requested_at"))
    carry = ["day", "route"]
    others = dated.where(~F.col("route").isin(PRICE_ROUTE, MACRO_ROUTE) | F.col("route").isNull()).select(
        *carry, F.lit("ok").alias("status"), F.lit(0).cast("long").alias("rows")
    )
    columns = [*carry, "status", "rows"]
    tagged = (
        ticker_lookup(dated, stg_prices, carry)
        .select(*columns)
        .unionByName(series_lookup(dated, stg_macro, carry).select(*columns))
        .unionByName(others)
    )
    return tagged.groupBy("day", "route", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("rows").cast("long").alias("rows_served")
    )


def serve_histories(requests: DataFrame, facts: DataFrame, key: str, block_requests: int = 1_000) -> DataFrame:
    """Every request (request_id, ``key``, ...) with each fact of its key, a request's together, oldest first.

    A key's requests are dealt to blocks of about ``block_requests``, and each
    block gets one row with the key's whole history, which has at most one
    entry a day.  So the answers, far larger than both tables, are made where
    they are used and never shuffled or sorted, and the requests of a popular
    key are spread over many tasks.
    """
    spark = requests.sparkSession
    asked = requests.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_requests).alias("blocks"))
    fact = F.struct("fecha", *(column for column in facts.columns if column not in (key, "fecha")))
    histories = facts.groupBy(key).agg(F.array_sort(F.collect_list(fact)).alias("facts"))
    copies = histories.join(asked, key).select(key, "facts", F.explode(F.sequence(F.lit(1), "blocks")).alias("block"))
    block = F.pmod(F.xxhash64("request_id"), "blocks") + 1
    # A fixed number of partitions: these small rows become large answers.
    dealt = requests.join(asked, key).withColumn("block", block).drop("blocks").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key, "block"
    )
    return dealt.join(copies.hint(SHUFFLE_JOIN), [key, "block"]).select(*requests.columns, F.inline("facts"))


def price_series_batch(requests: DataFrame, fct_prices: DataFrame) -> DataFrame:
    """Every ``prices`` request answered at once: one row per (request,
    fact row) in range; each request's rows together, oldest first."""
    asked = requests.where(F.col("route") == PRICE_ROUTE).select(
        "request_id", F.col("path_key").alias("ticker"), "desde", "hasta"
    )
    measures = ["open", "high", "low", "close", "volume"]
    served = serve_histories(asked, fct_prices.select("ticker", "fecha", *measures), "ticker")
    since = F.col("desde").isNull() | (F.col("fecha") >= F.col("desde"))
    until = F.col("hasta").isNull() | (F.col("fecha") <= F.col("hasta"))
    return served.where(since & until).select("request_id", "ticker", "fecha", *measures)


def macro_series_batch(requests: DataFrame, fct_macro: DataFrame) -> DataFrame:
    """Every ``macro`` request answered at once with its series' full
    history; each request's rows together, oldest first."""
    asked = requests.where(F.col("route") == MACRO_ROUTE).select("request_id", F.col("path_key").alias("series_id"))
    return serve_histories(asked, fct_macro.select("series_id", "fecha", "valor"), "series_id")


def json_documents(overview: DataFrame) -> DataFrame:
    """Each overview row as a JSON object with every key present (nulls
    written as ``null``), ISO dates and numeric measures."""
    doc = F.to_json(
        F.struct(*[F.col(c) for c in overview.columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
    return overview.select("metric_type", "metric_key", doc.alias("json"))


__all__ = [
    "chart_series",
    "first_tickers",
    "json_documents",
    "latest_fx",
    "latest_macro",
    "latest_prices",
    "macro_series",
    "macro_series_batch",
    "overview_document",
    "price_calendar",
    "price_series",
    "price_series_batch",
    "price_spans",
    "request_status_report",
    "series_lookup",
    "ticker_lookup",
]
