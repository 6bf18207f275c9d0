"""Properties against brute force on random, made-up landings."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from tickerlake.operators import bars
from tickerlake.operators.upsert import upsert
from tickerlake.plans import bronze
from tickerlake.sources.tables import PRICE_BARS, RAW_PRICES

TICKERS = ["^ZX", "Q-USD", "x=f", "A.B", "A.B "]
DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]
OFFSETS = ["+00:00", "-05:00", "+09:00", "+05:30"]
measure = st.one_of(st.none(), st.just(float("nan")), st.floats(0, 1000, allow_nan=False).map(lambda x: round(x, 3)))
bar = st.tuples(
    st.integers(1, 6),                 # fetch_id
    st.sampled_from(TICKERS),
    st.sampled_from(DAYS),
    st.sampled_from(OFFSETS),
    measure, measure, measure, measure, measure,
    st.integers(0, 4),                 # landing hour offset
)


def present(x):
    return x is not None and not math.isnan(x)


def to_rows(raw):
    base = dt.datetime(2024, 1, 10)
    return [
        (f, t, f"{d.isoformat()} 00:00:00{o}", a, b, c, e, v, base + dt.timedelta(hours=h * 10 + f))
        for f, t, d, o, a, b, c, e, v, h in raw
    ]


def brute_dedupe(rows):
    best = {}
    counts = {}
    closes, volumes = {}, {}
    for f, t, ts, o, h, l, c, v, at in rows:
        if not all(present(x) for x in (o, h, l, c, v)):
            continue
        key = (t, dt.date.fromisoformat(ts[:10]))
        counts[key] = counts.get(key, 0) + 1
        closes.setdefault(key, set()).add(c)
        volumes.setdefault(key, set()).add(v)
        if key not in best or (at, f) > (best[key][8], best[key][0]):
            best[key] = (f, t, ts, o, h, l, c, v, at)
    out = []
    for key, (f, t, ts, o, h, l, c, v, at) in best.items():
        revised = len(closes[key]) > 1 or len(volumes[key]) > 1
        out.append((t, key[1], o, h, l, c, int(v), f, at, counts[key], revised))
    return sorted(out, key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=0, max_size=25))
def test_dedupe_matches_brute_force_and_ignores_partitioning(spark, raw):
    rows = to_rows(raw)
    df = spark.createDataFrame(rows, PRICE_BARS)
    expected = brute_dedupe(rows)
    got = sorted(spark_rows(bars.bar_batch_dedupe(df)), key=repr)
    assert got == sorted([tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in expected], key=repr)
    reshuffled = df.repartition(5).sortWithinPartitions("fetched_at", ascending=False)
    assert spark_rows(bars.bar_batch_dedupe(reshuffled)) == spark_rows(bars.bar_batch_dedupe(df))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=25), st.lists(st.tuples(st.sampled_from(TICKERS), st.sampled_from(DAYS)), max_size=6, unique=True))
def test_upsert_is_idempotent_and_matches_brute_force(spark, raw, existing):
    rows = to_rows(raw)
    old_time, load_time = dt.datetime(2023, 1, 1), dt.datetime(2024, 2, 1)
    target_rows = [(t, d, 1.0, 1.0, 1.0, 1.0, 1, old_time) for t, d in existing]
    target = spark.createDataFrame(target_rows, RAW_PRICES)
    batch = bars.normalize_bars(spark.createDataFrame(rows, PRICE_BARS))
    once = bronze.upsert_price_batch(target, batch, load_time=load_time)
    once_rows = spark_rows(once)
    for limit in (0, 10_000):  # plain anti join, then the sliced one
        sliced = upsert(target, batch, ["ticker", "fecha"], order_by=["fetched_at", "fetch_id"], load_time=load_time,
                        slice_by=("ticker", "fecha"), slice_limit=limit)
        assert spark_rows(sliced) == once_rows
    twice = bronze.upsert_price_batch(spark.createDataFrame(once.collect(), RAW_PRICES), batch, load_time=load_time)
    assert spark_rows(twice) == once_rows
    winners = {(r[0], r[1]): r for r in brute_dedupe(rows)}
    expected = {(t, d): (t, d, 1.0, 1.0, 1.0, 1.0, 1, old_time) for t, d in existing}
    for key, w in winners.items():
        expected[key] = (w[0], w[1], w[2], w[3], w[4], w[5], w[6], load_time)
    assert once_rows == sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in expected.values()),
                               key=lambda r: tuple((v is None, repr(v)) for v in r))
