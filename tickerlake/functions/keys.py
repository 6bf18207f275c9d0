"""Deterministic surrogate keys for the Bronze grains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a null key part, so (a, null) and (a) hash apart.
# It is the spelling used by the common dbt surrogate-key macro, kept so that
# keys match warehouses built with it.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _as_column(part: Column | str) -> Column:
    return F.col(part) if isinstance(part, str) else part


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by ``-``.

    Dates render as ``yyyy-MM-dd``; a null part becomes ``NULL_KEY_PART``
    instead of disappearing (``concat_ws`` alone would skip it).
    """
    texts = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
