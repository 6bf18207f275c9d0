"""Declarative data-quality assertions and their violation queries.

Every assertion returns its violations as a DataFrame and passes when there
are none.  Counting checks are aggregates (partial aggregation before the
shuffle); nothing collects rows to the driver except one count per check.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_failures(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, failures, passed) for each column, from one
    aggregate over ``df``.  NaN is not null."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(model).alias("model"),
        F.col("p.column_name").alias("column_name"),
        F.col("p.failures").cast("long").alias("failures"),
        (F.col("p.failures") == 0).alias("passed"),
    )


def key_profile(facts: DataFrame, key: str, value: str, keep_missing: bool, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` with all that checks of counts need to know of a fact table, from one scan.

    n_rows, missing_<column> for each of ``columns``, and the newest fecha with
    its ``value``; without ``keep_missing`` the newest one that has a value.
    """
    dated = F.col("fecha") if keep_missing else F.when(F.col(value).isNotNull(), F.col("fecha"))
    return facts.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *(F.count_if(F.col(column).isNull()).alias(f"missing_{column}") for column in columns),
        F.max(dated).alias("fecha"),
        F.max_by(value, dated).alias(value),
    )


def profile_failures(
    profile: DataFrame, key: str, not_null: Mapping[str, Sequence[str]], model: str, parent: DataFrame
) -> DataFrame:
    """Report rows of the not-null checks of the models in ``not_null`` and of
    the relationship of ``model`` with its ``parent``, from a ``key_profile``."""
    parents = parent.select(key, F.lit(True).alias("known")).where(F.col(key).isNotNull()).distinct()
    orphaned = F.when(F.col(key).isNotNull() & F.col("known").isNull(), F.col("n_rows"))
    checks = [(name, "not_null", column, F.sum(f"missing_{column}")) for name, columns in not_null.items() for column in columns]
    checks.append((model, "relationships", key, F.sum(orphaned)))
    found = [
        F.struct(
            F.lit(name).alias("model"), F.lit(kind).alias("check_name"), F.lit(column).alias("column_name"),
            F.coalesce(total, F.lit(0)).cast("long").alias("failures"),
        )
        for name, kind, column, total in checks
    ]
    rows = profile.join(parents, key, "left").agg(F.array(*found).alias("found")).select(F.inline("found"))
    return rows.withColumn("passed", F.col("failures") == 0)


def unique_violations(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("dup_value"),
            "occurrences",
        )
    )


# Orphan keys are broadcast back to the child table only up to this many
# (counted first); beyond it a shuffle join finds their rows.
ORPHAN_KEY_LIMIT = 100_000


def relationship_orphans(
    child: DataFrame,
    model: str,
    column: str,
    parent: DataFrame,
    parent_column: str,
    row_key: str,
    broadcast_limit: int = ORPHAN_KEY_LIMIT,
) -> DataFrame:
    """Child rows whose non-null ``column`` has no equal ``parent_column``.

    The child is first reduced to its distinct keys (partial aggregation
    collapses a hot key before the shuffle) and those are compared with the
    parent's keys; only then are the orphan keys' rows fetched, by a
    broadcast semi join when the orphan keys are few (counted) and a shuffle
    join otherwise.  The full child table is never shuffled on the key.
    """
    present = child.where(F.col(column).isNotNull())
    parent_keys = parent.select(F.col(parent_column).alias(column)).distinct()
    orphan_keys = present.select(column).distinct().join(parent_keys, column, "left_anti")
    n = orphan_keys.count()
    side = F.broadcast(orphan_keys) if n <= broadcast_limit else orphan_keys
    return (
        present.join(side, column, "left_semi")
        .select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("orphan_value"),
            F.col(row_key).cast("string").alias("row_key"),
        )
    )


def accepted_values_violations(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-null values outside ``accepted`` with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def unique_combination_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Column tuples occurring more than once; nulls group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


# ---------------------------------------------------------------- declarations
@dataclass(frozen=True)
class Check:
    """One declared assertion on a model."""

    model: str
    kind: str  # not_null, unique, relationships, accepted_values, unique_combination
    columns: tuple[str, ...]
    parent: str | None = None
    parent_column: str | None = None
    row_key: str | None = None
    accepted: tuple[str, ...] = field(default=())

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    @property
    def needs(self) -> tuple[str, ...]:
        """Models the check reads."""
        return (self.model,) + ((self.parent,) if self.parent else ())


ACCEPTED_HOUSES = ("oficial", "binance")

NOT_NULL_COLUMNS = {
    "asset_catalog": ("ticker",),
    "indicator_catalog": ("series_id",),
    "stg_prices": ("ticker", "fecha", "close"),
    "stg_macro": ("series_id", "fecha"),
    "stg_fx_rates": ("fecha", "casa"),
    "dim_asset": ("ticker",),
    "dim_indicator": ("series_id",),
    "fct_daily_prices": ("price_key", "ticker", "fecha"),
    "fct_macro_indicators": ("indicator_key", "series_id", "fecha"),
    "market_overview": ("metric_type", "metric_key", "fecha", "value"),
}

UNIQUE_COLUMNS = (
    ("asset_catalog", "ticker"),
    ("indicator_catalog", "series_id"),
    ("dim_asset", "ticker"),
    ("dim_indicator", "series_id"),
    ("fct_daily_prices", "price_key"),
    ("fct_macro_indicators", "indicator_key"),
)


def declared_checks(accepted_houses: Sequence[str] = ACCEPTED_HOUSES) -> list[Check]:
    """The 31 assertions guarding the models."""
    checks = [Check(m, "not_null", (c,)) for m, cols in NOT_NULL_COLUMNS.items() for c in cols]
    checks += [Check(m, "unique", (c,)) for m, c in UNIQUE_COLUMNS]
    checks += [
        Check("fct_daily_prices", "relationships", ("ticker",), "dim_asset", "ticker", "price_key"),
        Check("fct_macro_indicators", "relationships", ("series_id",), "dim_indicator", "series_id", "indicator_key"),
        Check("stg_fx_rates", "accepted_values", ("casa",), accepted=tuple(accepted_houses)),
        Check("market_overview", "unique_combination", ("metric_type", "metric_key")),
    ]
    return checks


def check_failures(check: Check, models: Mapping[str, DataFrame]) -> DataFrame:
    """One report row (model, check_name, column_name, failures, passed)."""
    df = models[check.model]
    if check.kind == "not_null":
        return not_null_failures(df, check.model, check.columns).select(
            "model", F.lit("not_null").alias("check_name"), "column_name", "failures", "passed"
        )
    if check.kind == "unique":
        violations = unique_violations(df, check.model, check.columns[0])
    elif check.kind == "relationships":
        violations = relationship_orphans(
            df, check.model, check.columns[0], models[check.parent], check.parent_column, check.row_key
        )
    elif check.kind == "accepted_values":
        violations = accepted_values_violations(df, check.columns[0], check.accepted)
    elif check.kind == "unique_combination":
        violations = unique_combination_violations(df, check.columns)
    else:
        raise ValueError(f"unknown check kind {check.kind!r}")
    failures = violations.agg(F.count(F.lit(1)).cast("long").alias("failures"))
    return failures.select(
        F.lit(check.model).alias("model"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.column_name).alias("column_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def quality_report(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] | None = None,
    runnable: Callable[[Check], bool] | None = None,
) -> DataFrame:
    """All ``checks`` (default: the declared 31) as one report table.

    Not-null checks of one model share a single aggregate over it; every
    other check is one aggregate over its violations.  ``runnable`` filters
    out checks that cannot run (for instance, on a model that was skipped).
    """
    checks = declared_checks() if checks is None else checks
    chosen = [c for c in checks if runnable is None or runnable(c)]
    not_null = defaultdict(list)
    for c in chosen:
        if c.kind == "not_null":
            not_null[c.model].extend(c.columns)
    parts = [
        not_null_failures(models[m], m, cols).select(
            "model", F.lit("not_null").alias("check_name"), "column_name", "failures", "passed"
        )
        for m, cols in not_null.items()
    ]
    parts += [check_failures(c, models) for c in chosen if c.kind != "not_null"]
    if not parts:
        raise ValueError("no check to run")
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
