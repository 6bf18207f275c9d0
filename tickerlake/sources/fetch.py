"""Parallel per-key fetching from vendors, with retries inside the tasks.

A request table (one row per call to make) is spread over tasks; each task
calls the injected ``fetch`` function once per request, retrying a failed
call with exponential backoff (1 s, then 2 s by default) before giving up,
and streams the returned rows back as Arrow batches (``mapInArrow``, which
keeps NaN and null apart, unlike a pandas round trip).  A
call that still fails after the last attempt fails the task, which Spark
retries on another executor; if it keeps failing the whole job fails and no
landing is written.  The fetch function is any picklable callable mapping a
request (a dict of the request row) to a ``pyarrow.Table`` (or a pandas
DataFrame, where NaN in float columns would become null).
"""

from __future__ import annotations

import logging
import sys
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema

log = logging.getLogger(__name__)

# The task function and the vendor classes below run in Python workers.
# Shipping this module by value means executors need not have the library
# installed (or on their path) for a fetch job to run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTEMPTS = 3
BASE_DELAY = 1.0


def retry_with_backoff(
    call: Callable[[], object],
    attempts: int = ATTEMPTS,
    base_delay: float = BASE_DELAY,
    sleep: Callable[[float], None] = time.sleep,
):
    """Run ``call``; on any exception wait base_delay * 2**n and try again,
    up to ``attempts`` calls in all, then re-raise the last error."""
    for attempt in range(attempts):
        try:
            return call()
        except Exception:
            if attempt == attempts - 1:
                raise
            delay = base_delay * (2**attempt)
            log.warning("fetch attempt %d failed; retrying in %.1f s", attempt + 1, delay, exc_info=True)
            sleep(delay)
    raise RuntimeError("no attempt made")


def fetch_requests(
    requests: DataFrame,
    fetch: Callable[[dict], pd.DataFrame],
    schema: T.StructType,
    *,
    parallelism: int | None = None,
    order_by: Sequence[str] | None = None,
    attempts: int = ATTEMPTS,
    base_delay: float = BASE_DELAY,
) -> DataFrame:
    """Rows returned by ``fetch`` for every request row, fetched in parallel.

    ``parallelism`` spreads the requests over that many tasks (one shuffle of
    the small request table); each task makes its calls one after another.
    With ``order_by`` the requests are range-partitioned and sorted on those
    columns, so neighbouring calls land in the same task in order (useful to
    a vendor that serves a range per connection or caches by prefix).
    """
    names = schema.names
    arrow_schema = to_arrow_schema(schema)
    if order_by:
        n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
        requests = requests.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    elif parallelism:
        requests = requests.repartition(parallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The answers to one input batch go back as one Arrow table
            # (a few large record batches instead of one per call).
            frames = []
            for request in batch.to_pylist():
                frame = retry_with_backoff(lambda r=request: fetch(r), attempts, base_delay)
                if frame is None or len(frame) == 0:
                    continue
                if isinstance(frame, pd.DataFrame):
                    frame = pa.Table.from_pandas(frame[names], preserve_index=False)
                frames.append(frame.select(names))
            if frames:
                merged = pa.concat_tables(frames, promote_options="permissive").cast(arrow_schema)
                yield from merged.combine_chunks().to_batches(max_chunksize=65_536)

    return requests.mapInArrow(run, schema)
