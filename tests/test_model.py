"""Model scores against the closed form (Python lgamma) and fixed expected values."""

import math

import pytest
from pyspark.sql import functions as F
from revisit.functions.model import ModelParams, add_scores, likelihood_fold, pattern_count_bound
from revisit.operators.likelihood import pattern_likelihood
from revisit.operators.likelihood import all_patterns
from revisit.operators.scoring import score_grid

P = ModelParams(0.825, 0.68, 0.0876, 1.385)

# Expected values at the parameters above: x, t, n, ln L, prob_active, expected days
# over 7/14/21/28, daily usage, daily leave, prob_mau.
FIXED = [
    (0, 0, 0, 0.000000, 1.000000, 3.357763, 6.441320, 9.400216, 12.277952, 0.548173, 0.059487, 0.870477),
    (0, 0, 7, -1.632885, 0.532363, 0.349266, 0.684412, 1.010365, 1.329531, 0.260050, 0.180840, 0.363060),
    (1, 1, 5, -3.042973, 0.507366, 0.954372, 1.863973, 2.746119, 3.608544, 0.473127, 0.151400, 0.470260),
    (1, 1, 7, -3.300387, 0.348395, 0.505626, 0.990811, 1.462688, 1.924739, 0.506474, 0.192561, 0.316600),
    (2, 9, 9, -6.266263, 1.000000, 1.829295, 3.593521, 5.313388, 6.999741, 0.268920, 0.008365, 0.955416),
    (9, 9, 9, -1.995949, 1.000000, 6.362063, 12.497821, 18.479306, 24.344231, 0.935269, 0.008365, 0.991062),
    (89, 89, 89, -3.703533, 1.000000, 6.921121, 13.798781, 20.636143, 27.435956, 0.992487, 0.000968, 0.999024),
    (60, 60, 119, -9.946211, 0.000000, 0.000000, 0.000000, 0.000000, 0.000000, 0.988765, 0.017406, 0.000000),
]
SCORES = [
    "prob_active",
    "e_total_days_in_next_7_days",
    "e_total_days_in_next_14_days",
    "e_total_days_in_next_21_days",
    "e_total_days_in_next_28_days",
    "prob_daily_usage",
    "prob_daily_leave",
    "prob_mau",
]


def lbeta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def closed_l(p, x, t, n):
    a, b, g, d = p.as_tuple()

    def A(k):
        return math.exp(lbeta(a + x, b + k - x) - lbeta(a, b) + lbeta(g, d + k) - lbeta(g, d))

    def D(k):
        return math.exp(lbeta(a + x, b + k - x) - lbeta(a, b) + lbeta(g + 1, d + k) - lbeta(g, d))

    return A(n) + sum(D(k) for k in range(t, n))


def closed_scores(p, x, t, n):
    a, b, g, d = p.as_tuple()
    L = closed_l(p, x, t, n)

    def alive(m):
        return math.exp(lbeta(a + x, b + n - x) - lbeta(a, b) + lbeta(g, d + n + m) - lbeta(g, d)) / L

    q = (a + x) / (a + b + n)
    out = {"ln_l": math.log(L), "prob_active": alive(0)}
    for h in (7, 14, 21, 28):
        out[f"e_total_days_in_next_{h}_days"] = q * sum(alive(m) for m in range(1, h + 1))
    out["prob_daily_usage"] = a / (a + b) * closed_l(ModelParams(a + 1, b, g, d), x, t, n) / L
    out["prob_daily_leave"] = g / (g + d) * closed_l(ModelParams(a, b, g + 1, d), x, t, n) / L
    out["prob_mau"] = 1 - closed_l(p, x, t, n + 28) / L
    return out


def test_fixed_values(spark):
    df = spark.createDataFrame([r[:3] for r in FIXED], "frequency long, recency long, n long")
    out = add_scores(df, P).withColumn("ln_l", likelihood_fold("frequency", "recency", "n", P, gradient=False)["ln_l"])
    got = {(r.frequency, r.recency, r.n): r for r in out.collect()}
    for row in FIXED:
        r = got[row[:3]]
        assert r.ln_l == pytest.approx(row[3], abs=1e-6)
        for name, want in zip(SCORES, row[4:]):
            assert r[name] == pytest.approx(want, abs=1e-6), (row[:3], name)


@pytest.mark.parametrize("params", [P, ModelParams(1.2, 0.75, 0.66, 2.78), ModelParams(0.4, 2.5, 1.0, 4.0)])
def test_scores_match_closed_form(spark, params):
    patterns = [(0, 0, 0), (0, 0, 1), (1, 1, 1), (0, 0, 40), (3, 10, 40), (12, 30, 31), (5, 5, 119), (100, 110, 119)]
    df = spark.createDataFrame(patterns, "frequency long, recency long, n long")
    out = add_scores(df, params).withColumn(
        "ln_l", likelihood_fold("frequency", "recency", "n", params, gradient=False)["ln_l"]
    )
    for r in out.collect():
        want = closed_scores(params, r.frequency, r.recency, r.n)
        for name, value in want.items():
            assert r[name] == pytest.approx(value, rel=1e-8, abs=1e-10), (r.frequency, r.recency, r.n, name)


def test_prob_active_days_later(spark):
    df = spark.createDataFrame([(2, 3, 9), (4, 9, 9)], "frequency long, recency long, n long")
    base = {(r.frequency, r.n): r.prob_active for r in add_scores(df, P, scores=["prob_active"]).collect()}
    later = {(r.frequency, r.n): r.prob_active for r in add_scores(df, P, days_later=5, scores=["prob_active"]).collect()}
    a, b, g, d = P.as_tuple()
    for key, value in later.items():
        n = key[1]
        factor = math.exp(lbeta(g, d + n + 5) - lbeta(g, d + n))
        assert value == pytest.approx(base[key] * factor, rel=1e-10)
        assert value <= base[key]


def test_table_likelihood_and_gradient(spark):
    params = ModelParams(0.62, 0.85, 0.28, 5.5)
    patterns = [(t, x, n, 1) for n in (0, 1, 7, 30) for t in range(n + 1) for x in ([0] if t == 0 else range(1, t + 1))]
    hist = spark.createDataFrame(patterns, "recency long, frequency long, n long, n_custs long")
    out = pattern_likelihood(hist, params, 30).collect()
    assert len(out) == len(patterns)
    h = 1e-6
    for r in out[:: max(1, len(out) // 25)]:
        want = math.log(closed_l(params, r.frequency, r.recency, r.n))
        assert r.ln_l == pytest.approx(want, abs=1e-10)
        for i, name in enumerate(("d_alpha", "d_beta", "d_gamma", "d_delta")):
            up = list(params.as_tuple())
            down = list(params.as_tuple())
            up[i] += h
            down[i] -= h
            fd = (
                math.log(closed_l(ModelParams(*up), r.frequency, r.recency, r.n))
                - math.log(closed_l(ModelParams(*down), r.frequency, r.recency, r.n))
            ) / (2 * h)
            assert r[name] == pytest.approx(fd, rel=1e-5, abs=1e-7)


def test_grid_covers_every_pattern_and_sums_to_one(spark):
    w = 12
    grid = all_patterns(spark, w)
    assert grid.count() == pattern_count_bound(w)
    scored = score_grid(spark, P, w)
    # For each n, the histories behind a pattern number C(t-1, x-1) (x >= 1) or 1
    # (x = 0); their probabilities add up to one.
    rows = scored.select("frequency", "recency", "n", "ln_l").collect()
    totals = {}
    for r in rows:
        count = 1 if r.frequency == 0 else math.comb(r.recency - 1, r.frequency - 1)
        totals[r.n] = totals.get(r.n, 0.0) + count * math.exp(r.ln_l)
    assert set(totals) == set(range(w))
    for n, total in totals.items():
        assert total == pytest.approx(1.0, abs=1e-9), n


def test_long_history_stays_finite(spark):
    df = spark.createDataFrame([(0, 0, 3000), (1500, 2999, 3000)], "frequency long, recency long, n long")
    out = add_scores(df, P).withColumn("ln_l", likelihood_fold("frequency", "recency", "n", P, gradient=False)["ln_l"])
    for r in out.collect():
        for name in SCORES + ["ln_l"]:
            assert math.isfinite(r[name])


def test_gamma_equal_one_is_finite(spark):
    df = spark.createDataFrame([(3, 5, 9)], "frequency long, recency long, n long")
    r = add_scores(df, ModelParams(0.8, 0.7, 1.0, 1.4)).first()
    assert all(math.isfinite(r[name]) for name in SCORES)


def test_pattern_table_matches_per_pattern_folds(spark):
    from revisit.operators.likelihood import score_table

    w = 30
    table = score_table(spark, P, w, days_later=2).alias("t")
    folds = add_scores(all_patterns(spark, w), P, days_later=2).withColumn(
        "ln_l", likelihood_fold("frequency", "recency", "n", P, gradient=False)["ln_l"]
    ).alias("f")
    joined = table.join(folds, ["frequency", "recency", "n"])
    assert joined.count() == pattern_count_bound(w)
    worst = joined.select(*[F.max(F.abs(F.col(f"t.{c}") - F.col(f"f.{c}"))).alias(c) for c in SCORES + ["ln_l"]]).first()
    assert max(worst) < 1e-9


def test_scoring_keeps_rows_outside_the_window(spark):
    from revisit.operators.scoring import score_clients

    rfn = spark.createDataFrame(
        [("a", 1, 2, 3, 9), ("b", 1, 1, 1, 40)], "client_id string, sample_id int, frequency long, recency long, n long"
    )
    out = {r.client_id: r for r in score_clients(rfn, P, window_days=10, publish=False).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].prob_active is not None and out["b"].prob_active is None


@pytest.mark.parametrize("window", [21, 120, 365])
def test_scores_of_any_window_match_the_closed_form(spark, window):
    from revisit.operators.scoring import score_clients

    last = window - 1
    patterns = [(0, 0, 0), (0, 0, last), (1, 1, last), (5, 9, 14), (10, last - 3, last), (last, last, last), (last // 2, last - 1, last)]
    df = spark.createDataFrame(patterns, "frequency long, recency long, n long")
    for r in score_clients(df, P, window_days=window, scores=["ln_l", *SCORES], publish=False).collect():
        for name, value in closed_scores(P, r.frequency, r.recency, r.n).items():
            assert r[name] == pytest.approx(value, rel=1e-7, abs=1e-10), (r.frequency, r.recency, r.n, name)
