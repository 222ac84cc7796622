"""Properties over generated inputs: watermarks, categories, numbering."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetstream.functions.usage import STREAM_RULES, TABLE_RULES, usage_category
from fleetstream.operators.lateness import with_watermark
from fleetstream.operators.numbering import number_rows

T0 = dt.datetime(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

records = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(0, 3600), st.integers(1, 3)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


@SETTINGS
@given(records, st.integers(1, 16), st.integers(0, 30))
def test_watermark_is_the_running_maximum(spark, recs, slice_size, delay_s):
    # (log partition, offset, seconds after T0, number of copies)
    rows = [(p, o, T0 + dt.timedelta(seconds=s)) for p, o, s, n in recs for _ in range(n)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, rowtime timestamp")
    delay = dt.timedelta(seconds=delay_s)
    got = {(r.partition, r.offset): r.watermark
           for r in with_watermark(df, delay, slice_size=slice_size).collect()}
    want = {}
    for p in {r[0] for r in recs}:
        high = None
        for _, o, s, _ in sorted((r for r in recs if r[0] == p), key=lambda r: r[1]):
            want[(p, o)] = None if high is None else high - delay
            ts = T0 + dt.timedelta(seconds=s)
            high = ts if high is None else max(high, ts)
    assert got == want


measures = st.lists(st.tuples(st.one_of(st.none(), st.integers(3900, 4850)),
                              st.one_of(st.none(), st.integers(190, 250))), min_size=1, max_size=40)


@SETTINGS
@given(measures)
def test_categories_follow_their_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "average_rpm int, engine_temperature int")
    for rpm_t, r in zip(pairs, df.select(usage_category(TABLE_RULES).alias("t"),
                                         usage_category(STREAM_RULES).alias("s")).collect()):
        rpm, temp = rpm_t

        def holds(cond):
            try:
                return bool(cond())
            except TypeError:
                return False

        t_high = holds(lambda: rpm >= 4750 and temp >= 240)
        t_norm = holds(lambda: 4000 < rpm < 4750) or holds(lambda: 200 < temp < 240)
        low = holds(lambda: rpm <= 4000 and temp <= 200)
        assert r.t == ("HIGH" if t_high else "NORMAL" if t_norm else "LOW" if low else None)
        assert t_high + t_norm + low <= 1
        if r.t != r.s:
            assert rpm == 4750 or temp == 240


@SETTINGS
@given(st.lists(st.integers(0, 5), min_size=1, max_size=80), st.integers(1, 6))
def test_numbering_has_no_gaps(spark, keys, ranges):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int")
    got = sorted((r.k, r.i, r.number) for r in number_rows(df, ["k", "i"], ranges=ranges).collect())
    assert [n for _, _, n in got] == list(range(1, len(keys) + 1))
