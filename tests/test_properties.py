"""Property tests: random activity against a brute-force summary, and the laws of the scores."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from revisit.functions.dates import Windows
from revisit.operators import scoring, summary

H = dt.date(2026, 3, 1)
W, K = 15, 4
WINDOWS = Windows(H, W, K)

day_offsets = st.integers(min_value=-3, max_value=W + K + 2)
client = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(min_value=0, max_value=2))
rows = st.lists(st.tuples(client, day_offsets), min_size=1, max_size=40)


def brute_force(activity):
    out = {}
    for (cid, bucket), off in activity:
        day = WINDOWS.model_start + dt.timedelta(days=off)
        if WINDOWS.model_start <= day < H:
            out.setdefault((cid, bucket), set()).add(day)
    hold = {}
    for (cid, _), off in activity:
        day = WINDOWS.model_start + dt.timedelta(days=off)
        if H <= day <= WINDOWS.holdout_end:
            hold.setdefault(cid, set()).add(day)
    result = {}
    for (cid, bucket), days in out.items():
        lo, hi = min(days), max(days)
        result[(cid, bucket)] = ((hi - lo).days, len(days) - 1, (H - lo).days - 1, len(hold.get(cid, ())))
    return result


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_summary_matches_brute_force(spark, activity):
    df = spark.createDataFrame(
        [(cid, bucket, WINDOWS.model_start + dt.timedelta(days=off)) for (cid, bucket), off in activity],
        "client_id string, sample_id int, submission_date date",
    )
    got = {(r.client_id, r.sample_id): (r.recency, r.frequency, r.n, r.n_holdout) for r in summary.rfn_table(df, WINDOWS).collect()}
    assert got == brute_force(activity)


params = st.tuples(
    st.floats(0.05, 5.0), st.floats(0.05, 5.0), st.floats(0.02, 3.0), st.floats(0.05, 8.0)
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(params)
def test_score_laws(spark, p):
    from revisit.operators.likelihood import all_patterns

    w = 20
    rfn = all_patterns(spark, w).withColumn("client_id", F.lit("x"))
    out = scoring.score_clients(rfn, p, window_days=w, publish=False).collect()
    for r in out:
        assert 0.0 <= r.prob_active <= 1.0
        assert 0.0 < r.prob_daily_usage < 1.0 and 0.0 < r.prob_daily_leave < 1.0
        assert 0.0 <= r.prob_mau <= 1.0
        e = [r.e_total_days_in_next_7_days, r.e_total_days_in_next_14_days, r.e_total_days_in_next_21_days, r.e_total_days_in_next_28_days]
        assert all(0.0 <= v <= h + 1e-9 for v, h in zip(e, (7, 14, 21, 28)))
        assert all(a <= b + 1e-12 for a, b in zip(e, e[1:]))
        if r.recency < r.n:
            assert r.prob_mau <= r.prob_active + 1e-12
        if r.recency == r.n:
            assert r.prob_active == 1.0
