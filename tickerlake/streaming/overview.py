"""The market overview kept current while bars and payloads stream in.

Two streams upsert Bronze prices and Bronze macro (``streaming.loads``).
After every micro-batch the overview is maintained incrementally: a key's
newest row can only change when the key receives a delivery, so only the
tickers (or series) in the micro-batch are re-ranked, from Bronze filtered
to those keys, and their rows replace the old ones; every other row is
kept.  The first version is computed in full.  Updates are serialised by a
lock.  Once all input is consumed the overview equals the full refresh.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import marts, staging
from tickerlake.session import new_work_dir
from tickerlake.sources.tables import Tables, stream_path
from tickerlake.sources.versions import VersionedTable
from tickerlake.streaming.loads import (
    LANDING_TIME,
    PROCESSING_TIME,
    bronze_view,
    start_macro_stream,
    start_price_stream,
)


class LiveOverview:
    """Bronze stores, their streams and the published overview."""

    def __init__(self, spark: SparkSession, work_dir: str, tables: Tables):
        self.spark = spark
        self.tables = tables
        self.prices = VersionedTable(spark, f"{work_dir}/raw_prices", date_col="fecha")
        self.macro = VersionedTable(spark, f"{work_dir}/raw_macro", date_col="fecha")
        self.overview = VersionedTable(spark, f"{work_dir}/market_overview")
        self.work_dir = work_dir
        self._lock = threading.Lock()

    def _bronze(self, store: VersionedTable, seed: DataFrame) -> DataFrame:
        return bronze_view(store) if store.exists() else seed

    def rebuild(self) -> int:
        """Compute the whole overview from the newest Bronze versions."""
        with self._lock:
            return self._rebuild()

    def _rebuild(self) -> int:
        t = self.tables
        overview = marts.market_overview_from_silver(
            staging.stg_prices(self._bronze(self.prices, t.raw_prices)),
            staging.stg_macro(self._bronze(self.macro, t.raw_macro)),
            staging.stg_fx_rates(t.exchange_rates),
            t.asset_catalog,
            t.indicator_catalog,
        )
        return self.overview.publish(overview, sort_by=["metric_type", "metric_key"])

    def _replace(self, metric_type: str, key: str, touched_keys: DataFrame, fresh: DataFrame) -> int:
        touched = touched_keys.select(
            F.lit(metric_type).alias("metric_type"), F.col(key).alias("metric_key")
        ).distinct()
        kept = self.overview.read().join(touched, ["metric_type", "metric_key"], "left_anti")
        return self.overview.publish(kept.unionByName(fresh), sort_by=["metric_type", "metric_key"])

    def prices_changed(self, _batch_id: int, deliveries: DataFrame) -> int:
        """Re-rank the tickers of a price micro-batch."""
        with self._lock:
            if not self.overview.exists():
                return self._rebuild()
            tickers = deliveries.select("ticker").distinct()
            bronze = self._bronze(self.prices, self.tables.raw_prices).join(tickers, "ticker", "left_semi")
            fresh = marts.latest_price_rows_from_catalog(staging.stg_prices(bronze), self.tables.asset_catalog)
            return self._replace("price", "ticker", tickers, fresh)

    def macro_changed(self, _batch_id: int, deliveries: DataFrame) -> int:
        """Re-rank the series of a macro micro-batch (a series whose values
        all became missing drops out)."""
        with self._lock:
            if not self.overview.exists():
                return self._rebuild()
            series = deliveries.select("series_id").distinct()
            bronze = self._bronze(self.macro, self.tables.raw_macro).join(series, "series_id", "left_semi")
            fresh = marts.latest_macro_rows_from_catalog(staging.stg_macro(bronze), self.tables.indicator_catalog)
            return self._replace("macro", "series_id", series, fresh)

    def run(
        self,
        price_source: str,
        macro_source: str,
        *,
        price_glob: str | None = None,
        macro_glob: str | None = None,
        max_files_per_trigger: int | None = None,
        clock: str = PROCESSING_TIME,
    ) -> DataFrame:
        """Consume everything available on both streams, then return the
        newest overview."""
        t = self.tables
        prices = start_price_stream(
            self.spark, price_source, self.prices, f"{self.work_dir}/checkpoints/prices",
            seed=t.raw_prices, glob=price_glob, max_files_per_trigger=max_files_per_trigger,
            clock=clock, on_publish=self.prices_changed,
        )
        macro = start_macro_stream(
            self.spark, macro_source, self.macro, f"{self.work_dir}/checkpoints/macro",
            seed=t.raw_macro, glob=macro_glob, max_files_per_trigger=max_files_per_trigger,
            clock=clock, quarantine_root=f"{self.work_dir}/quarantine", on_publish=self.macro_changed,
        )
        prices.awaitTermination()
        macro.awaitTermination()
        if not self.overview.exists():
            self.rebuild()
        return self.overview.read()


def overview_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both landing tables of ``base_dir`` and return the overview
    once all input is consumed."""
    live = LiveOverview(spark, new_work_dir(spark, "overview-stream"), Tables(spark, base_dir))
    return live.run(
        stream_path(base_dir, "price_bars"), stream_path(base_dir, "macro_payloads"), clock=LANDING_TIME
    )
