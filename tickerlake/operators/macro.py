"""Macro-series payloads: JSON parsing, value-text rules, quarantine.

Each landed payload is one JSON response per series and fetch, whose
``observations`` array holds objects with ``date`` and ``value`` text.  The
payload is parsed with a narrow schema (only the two fields used), exploded to
one row per observation, and every value text is classified: exactly ``.``
means missing, a plain decimal number parses, anything else is invalid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.parsing import (
    MISSING_TEXT,
    iso_date,
    is_valid_value_text,
    value_from_text,
)

# The part of a payload that is read; other fields are skipped by the parser.
OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField(
            "observations",
            T.ArrayType(
                T.StructType([T.StructField("date", T.StringType()), T.StructField("value", T.StringType())])
            ),
        )
    ]
)

_PAYLOAD_KEYS = ["fetch_id", "series_id", "fetched_at"]


def _with_observations(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("__obs", F.from_json("payload", OBSERVATIONS_SCHEMA).getField("observations"))


def _required(condition, message: str):
    """A filter that keeps every row and fails the running job where ``condition`` does not hold."""
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(F.lit(message)).cast("boolean"))


def payload_observations(
    payloads: DataFrame, observation_start: dt.date | str | None = None, strict: bool = False
) -> DataFrame:
    """One row per observation element of every payload that has an array:
    fetch_id, series_id, fetched_at, fecha (``yyyy-MM-dd``) and value_text
    exactly as written.  Payloads without ``observations`` yield nothing
    here; see ``payloads_without_observations``.  With ``observation_start``
    elements dated before it are dropped; with ``strict`` a payload without
    ``observations`` fails the running job."""
    parsed = _with_observations(payloads)
    if strict:
        parsed = parsed.where(_required(F.col("__obs").isNotNull(), "macro payload without observations"))
    obs = (
        parsed
        .select(*_PAYLOAD_KEYS, F.explode("__obs").alias("o"))
        .select(*_PAYLOAD_KEYS, iso_date(F.col("o.date")).alias("fecha"), F.col("o.value").alias("value_text"))
    )
    if observation_start is not None:
        start = observation_start if isinstance(observation_start, dt.date) else dt.date.fromisoformat(observation_start)
        obs = obs.where(F.col("fecha") >= F.lit(start))
    return obs


def payloads_without_observations(payloads: DataFrame) -> DataFrame:
    """Payload rows whose JSON has no ``observations`` array (error documents,
    malformed JSON)."""
    return _with_observations(payloads).where(F.col("__obs").isNull()).drop("__obs")


def parse_missing_values(observations: DataFrame, strict: bool = False) -> DataFrame:
    """Every distinct value text with its verdict: ``valid`` and ``valor``.

    ``.`` is valid and null; a decimal number is valid and parsed; anything
    else (empty, letters, ``n/a``, ``1,25``) is invalid and null, or fails the
    running job with ``strict``.
    """
    texts = observations.select("value_text").distinct()
    if strict:
        texts = texts.where(_required(is_valid_value_text("value_text"), "macro value is neither a number nor missing"))
    return texts.select(
        "value_text",
        is_valid_value_text("value_text").alias("valid"),
        value_from_text("value_text").alias("valor"),
    )


OK = "ok"
BAD_VALUE = "bad_value"
BAD_DATE = "bad_date"
NO_OBSERVATIONS = "no_observations"


def classified_observations(payloads: DataFrame) -> DataFrame:
    """Every observation element and every payload without an array, from a
    single parse of each payload.

    Rows: fetch_id, series_id, fetched_at, fecha, value_text and ``status``:
    ``ok`` (a loadable value), ``bad_value`` (neither ``.`` nor a decimal
    number), ``bad_date`` (no valid date, so no key to load it under) or ``no_observations`` (the payload has no array; fecha and
    value_text null).  ``posexplode_outer`` keeps payloads without an array as
    one row (position null) and drops empty arrays, so one JSON parse serves
    both the load and its quarantine.
    """
    parsed = _with_observations(payloads).select(
        *_PAYLOAD_KEYS, F.col("__obs").isNull().alias("__missing"), F.posexplode_outer("__obs").alias("__pos", "o")
    )
    value = F.col("o.value")
    status = (
        F.when(F.col("__missing"), F.lit(NO_OBSERVATIONS))
        .when(~is_valid_value_text(value), F.lit(BAD_VALUE))
        .when(iso_date(F.col("o.date")).isNull(), F.lit(BAD_DATE))
        .otherwise(F.lit(OK))
    )
    return parsed.where(F.col("__missing") | F.col("__pos").isNotNull()).select(
        *_PAYLOAD_KEYS,
        iso_date(F.col("o.date")).alias("fecha"),
        value.alias("value_text"),
        status.alias("status"),
    )


def errors_from_classified(classified: DataFrame) -> DataFrame:
    """The quarantine rows of ``classified_observations``."""
    return classified.where(F.col("status") != OK).select(
        "fetch_id", "series_id", "fecha", "value_text", F.col("status").alias("reason")
    )


def batch_from_classified(classified: DataFrame) -> DataFrame:
    """The loadable observations of ``classified_observations``."""
    return classified.where(F.col("status") == OK).select(
        "series_id",
        "fecha",
        F.when(F.col("value_text") == F.lit(MISSING_TEXT), F.lit(None).cast("double"))
        .otherwise(value_from_text("value_text"))
        .alias("valor"),
        "fetched_at",
        "fetch_id",
    )


def macro_parse_errors(payloads: DataFrame) -> DataFrame:
    """Everything a load cannot take: payloads without observations
    (``no_observations``) and elements whose value is neither ``.`` nor a
    decimal number (``bad_value``), one row per occurrence, from one parse.
    Elements whose only fault is their date are in a load's quarantine."""
    errors = errors_from_classified(classified_observations(payloads))
    return errors.where(F.col("reason") != BAD_DATE)


def observation_batch(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Loadable observations: series_id, fecha, valor (null for ``.``) with
    the payload's fetched_at and fetch_id for ordering.

    Quarantine mode (``strict=False``) leaves out payloads without
    observations and invalid values; strict mode fails the running job on
    either, inside the scan that feeds the write.
    """
    classified = classified_observations(payloads)
    if strict:
        message = F.concat(
            F.lit("macro payload rejected ("),
            F.col("status"),
            F.lit("): series_id="),
            F.coalesce(F.col("series_id"), F.lit("null")),
            F.lit(" fetch_id="),
            F.coalesce(F.col("fetch_id").cast("string"), F.lit("null")),
            F.lit(" value="),
            F.coalesce(F.col("value_text"), F.lit("null")),
        )
        classified = classified.where(F.when(F.col("status") != OK, F.raise_error(message)).otherwise(F.lit(True)))
    return batch_from_classified(classified)


def quarantine_summary(errors: DataFrame) -> DataFrame:
    """Quarantined rows grouped per series and reason (an aggregate with
    partial aggregation; one row per group)."""
    return errors.groupBy("series_id", "reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("fetch_id").alias("payloads"),
        F.min("fecha").alias("first_fecha"),
        F.max("fecha").alias("last_fecha"),
    )
