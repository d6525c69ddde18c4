"""Sampling, population guard and maximum-likelihood fits."""

import hashlib

import pytest
from pyspark.sql import functions as F

from revisit.operators import fitting

# Counts of 11,104 clients all observed over n = 6 opportunities, by recency t and
# frequency x (rows t = 0..6, columns x = 0..t); the published estimates for this
# histogram are alpha 1.204, beta 0.750, gamma 0.657, delta 2.783.
DONOR = {
    0: [3464],
    1: [0, 1091],
    2: [0, 277, 613],
    3: [0, 129, 255, 322],
    4: [0, 78, 155, 181, 240],
    5: [0, 119, 173, 225, 284, 335],
    6: [0, 129, 234, 357, 512, 728, 1203],
}


@pytest.fixture(scope="module")
def donor(spark):
    rows = [(t, x, 6, c) for t, xs in DONOR.items() for x, c in enumerate(xs) if c]
    return spark.createDataFrame(rows, "recency long, frequency long, n long, n_custs long")


def test_donor_fit_unpenalised(donor):
    r = fitting.fit_parameters(donor, penalty=0.0).first()
    assert (r.alpha, r.beta, r.gamma, r.delta) == pytest.approx((1.204, 0.750, 0.657, 2.783), abs=1e-3)
    assert r.ll == pytest.approx(-33225.58, abs=0.01)
    assert r.n_users == 11104


def test_donor_fit_penalised(donor):
    r = fitting.fit_parameters(donor, penalty=0.01).first()
    assert (r.alpha, r.beta, r.gamma, r.delta) == pytest.approx((1.204, 0.750, 0.656, 2.778), abs=1e-3)


def test_fit_ignores_how_patterns_are_split(spark, donor):
    split = donor.withColumn("part", F.explode(F.array(F.lit(1), F.lit(2)))).select(
        "recency", "frequency", "n", (F.col("n_custs") / 2).cast("long").alias("a"), "part", "n_custs"
    ).select("recency", "frequency", "n", F.when(F.col("part") == 1, F.col("a")).otherwise(F.col("n_custs") - F.col("a")).alias("n_custs"))
    dirty = split.unionByName(spark.createDataFrame([(1, 3, 6, 50), (5, 0, 6, 7)], split.schema))
    a = fitting.fit_parameters(fitting.clean_histogram(dirty), penalty=0.0).first()
    assert (a.alpha, a.beta, a.gamma, a.delta) == pytest.approx((1.204, 0.750, 0.657, 2.783), abs=1e-3)
    assert a.n_users == 11104


def test_cohorts_are_fitted_independently(spark, donor):
    both = donor.withColumn("cohort", F.lit("donors")).unionByName(
        donor.where(F.col("n_custs") > 300).withColumn("cohort", F.lit("heavy"))
    )
    together = {r.cohort: r for r in fitting.fit_cohorts(both).collect()}
    alone = fitting.fit_cohorts(donor.withColumn("cohort", F.lit("donors"))).first()
    assert together["donors"].alpha == pytest.approx(alone.alpha, rel=1e-6)
    assert together["donors"].delta == pytest.approx(alone.delta, rel=1e-6)
    assert together["heavy"].n_patterns == donor.where(F.col("n_custs") > 300).count()


def test_sample_matches_md5_rule(spark):
    ids = [f"client-{i}" for i in range(400)] + ["", "Ünïcode-id"]
    df = spark.createDataFrame([(c, 1) for c in ids], "client_id string, sample_id int")
    kept = {r.client_id for r in fitting.sample_clients(df, 0.1, 0).collect()}
    want = {c for c in ids if int(hashlib.md5(f"0:{c}".encode()).hexdigest()[:8], 16) < 0.1 * 2**32}
    assert kept == want
    again = {r.client_id for r in fitting.sample_clients(df.repartition(5), 0.1, 0).collect()}
    assert again == kept


def test_population_guard_is_strict(spark):
    hist = spark.createDataFrame([(0, 0, 3, 30), (1, 1, 3, 20)], "recency long, frequency long, n long, n_users long")
    row = fitting.training_population(hist, 50).first()
    assert (row.n_users, row.n_patterns, row.passed) == (50, 2, False)
    assert fitting.training_population(hist, 49).first().passed
    with pytest.raises(ValueError, match="50 sampled clients, need more than 50"):
        fitting.check_population(hist, 50)
    empty = hist.where(F.lit(False))
    assert fitting.training_population(empty, 0).first().n_users == 0


def test_log_likelihood_matches_pattern_sum(spark, donor):
    params = (0.62, 0.85, 0.28, 5.5)
    total = fitting.log_likelihood(donor, params).first()
    per = fitting.pattern_log_likelihood(donor, params).agg(F.sum("weighted")).first()[0]
    assert total.ll == pytest.approx(per, rel=1e-12)
    assert total.n_users == 11104


def test_second_derivatives_match_gradient_differences(spark, donor):
    from revisit.operators.likelihood import GRAD, HESSIAN, PAIRS, PARAMS, likelihood_sums

    params, h = dict(zip(PARAMS, (0.62, 0.85, 0.28, 5.5))), 1e-5
    schema = "group int, alpha double, beta double, gamma double, delta double"
    rows = [(0, *params.values())]
    for i, name in enumerate(PARAMS):
        for sign in (1, -1):
            rows.append((len(rows), *(params | {name: params[name] + sign * h}).values()))
    groups = donor.select(F.explode(F.sequence(F.lit(0), F.lit(8))).alias("group"), "*")
    got = {r["group"]: r for r in likelihood_sums(groups, spark.createDataFrame(rows, schema)).collect()}
    for (i, j), name in zip(PAIRS, HESSIAN):
        slope = (got[1 + 2 * i][GRAD[j]] - got[2 + 2 * i][GRAD[j]]) / (2 * h)
        assert got[0][name] == pytest.approx(slope, rel=1e-5, abs=1e-3), name


def test_standard_errors(spark, donor):
    once = donor.withColumn("cohort", F.lit("once"))
    both = once.unionByName(donor.withColumn("cohort", F.lit("twice")).withColumn("n_custs", 2 * F.col("n_custs")))
    got = {(r.cohort, r.parameter): r for r in fitting.cohort_param_errors(both).collect()}
    alone = {r.parameter: r for r in fitting.cohort_param_errors(once).collect()}
    assert len(got) == 8
    for name, r in alone.items():
        assert got["once", name].std_error == pytest.approx(r.std_error, rel=1e-6) and r.std_error > 0
        assert got["twice", name].estimate == pytest.approx(r.estimate, rel=1e-6)
        assert got["twice", name].std_error == pytest.approx(r.std_error / 2**0.5, rel=1e-6)


def test_many_small_cohorts_are_fitted_together(spark, donor):
    many = donor.withColumn("c", F.explode(F.sequence(F.lit(1), F.lit(300)))).select(
        F.when(F.col("c") > 1, F.col("c").cast("string")).alias("cohort"), "recency", "frequency", "n", (F.col("n_custs") * F.col("c")).alias("n_custs")
    )
    rows = fitting.fit_cohorts(many).collect()
    assert len(rows) == 300 and None in {r.cohort for r in rows}
    assert all((r.alpha, r.beta, r.gamma, r.delta) == pytest.approx((1.204, 0.750, 0.657, 2.783), abs=1e-3) for r in rows)


def test_a_fit_without_a_maximum_raises(spark):
    # Clients seen every day determine neither beta nor the chance to leave.
    always = spark.createDataFrame([(9, 9, 9, 100)], "recency long, frequency long, n long, n_custs long")
    with pytest.raises(fitting.FitNotConverged):
        fitting.fit_parameters(always, penalty=0.0)
