"""Answers of the data routes as JSON documents, one per path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST = "latest"
_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def _answer(path: Column | str, content: Column, records: Column) -> list[Column]:
    path = F.lit(path) if isinstance(path, str) else path
    return [path.alias("path"), F.to_json(content, _JSON_OPTIONS).alias("document"), records.cast("long").alias("records")]


def latest_answers(overview_document: DataFrame) -> DataFrame:
    """The four documents of latest values, from the dashboard's one nested record."""
    prices, macro, fx = F.col("prices"), F.col("macro"), F.col("fx")
    rates = F.col("fx.oficial").isNotNull().cast("int") + F.col("fx.binance").isNotNull().cast("int")
    answers = [
        _answer(f"/prices/{LATEST}", prices, F.size(prices)),
        _answer(f"/macro/{LATEST}", macro, F.size(macro)),
        _answer(f"/fx/{LATEST}", fx, rates),
        _answer("/overview", F.struct("prices", "macro", "fx"), F.size(prices) + F.size(macro) + rates),
    ]
    return overview_document.select(F.inline(F.array(*(F.struct(*columns) for columns in answers))))


def history_answers(facts: DataFrame, route: str, key: str) -> DataFrame:
    """One document per ``key`` below ``route``: its rows of ``facts``, oldest first.

    A history has one row per date, so the calendar bounds a document.  A key
    named like the route of latest values, or null, has no path of its own.
    """
    row = F.struct("fecha", *(name for name in facts.columns if name != "fecha"))
    histories = facts.where(F.col(key) != LATEST).groupBy(key).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return histories.select(*_answer(F.concat(F.lit(f"/{route}/"), key), F.col("rows"), F.size("rows")))
