"""Reports built on client summaries and scores: model checks, segments and forecasts.

All of them are aggregations over the scored or summarised client tables, so they
grow with the client count and run with partial (map-side) aggregation.  Where a
report needs the model at many horizons (the daily forecast), it works per
distinct history pattern, whose number is bounded by the window length.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.functions.dates import Windows, to_date
from revisit.functions.model import ModelParams, add_scores, expected_days_column
from revisit.functions.special import lgamma_sql
from revisit.operators.likelihood import PARAMS, score_sums
from revisit.operators.scoring import PATTERN_KEYS, score_clients
from revisit.operators.summary import rfn_table

# --- holdout checks ---------------------------------------------------------------


def holdout_evaluation(rfn_with_holdout: DataFrame, params, horizon: int, window_days: int = 120) -> DataFrame:
    """Predicted against actual active days over a ``horizon``-day holdout, per client row.

    ``rfn_with_holdout`` must carry ``n_holdout`` counted over the same ``horizon`` days.
    """
    name = expected_days_column(horizon)
    scored = score_clients(
        rfn_with_holdout, params, (horizon,), window_days=window_days, scores=[name], publish=False
    )
    return scored.select(
        "client_id",
        "sample_id",
        "frequency",
        "recency",
        "n",
        F.col(name).alias("predicted"),
        F.col("n_holdout").alias("actual"),
        (F.col(name) - F.col("n_holdout")).alias("error"),
    )


def param_set_backtest(rfn_with_holdout: DataFrame, params: DataFrame, run_date, horizon: int = 28, window_days: int = 120) -> DataFrame:
    """How well each parameter set dated on or before ``run_date`` forecasts the same ``horizon`` days.

    ``rfn_with_holdout`` must carry ``n_holdout`` counted over those days.  The clients are read
    once, to count them by history and outcome; every parameter set is then judged on these
    counts, whose number does not grow with the clients.
    """
    day, expected = to_date(run_date), expected_days_column(horizon)
    sets = [(r[0], ModelParams.of(r)) for r in params.where(F.col("submission_date_s3") <= F.lit(day)).select("submission_date_s3", *PARAMS).collect()]
    outcomes = rfn_with_holdout.groupBy("frequency", "recency", "n", "n_holdout").agg(F.count("n").alias("clients"))
    measures = ("n_clients", "predicted_days", "actual_days", "mae", "predicted_active", "actual_active", "brier")

    def judge(batches):
        for batch in batches:
            x, t, n, actual, clients = (np.array(batch.column(i)) for i in range(5))
            seen, rows = actual >= 1, []
            for _, values in sets:
                by_n, by_t = score_sums(values, window_days, (horizon,), horizon)
                total = by_n["total"][x, n] + (by_t["total"][x, t] - by_t["total"][x, n])
                days, active = by_n[expected][x, n] / total, by_n["prob_mau"][x, n] / total
                each = (1, days, actual, np.abs(days - actual), active, seen, (active - seen) ** 2)
                rows.append([float((clients * v).sum()) for v in each])
            dates = pa.array([date for date, _ in sets], pa.date32())
            yield pa.RecordBatch.from_arrays([dates, *map(pa.array, np.array(rows).reshape(-1, len(measures)).T)], names=["submission_date_s3", *measures])

    parts = outcomes.mapInArrow(judge, "submission_date_s3 date, " + ", ".join(f"{m} double" for m in measures))
    total = parts.groupBy("submission_date_s3").agg(*(F.sum(m).alias(m) for m in measures))
    count = lambda name: F.col(name).cast("long").alias(name)
    mean = lambda name: (F.col(name) / F.col("n_clients")).alias(name)
    return total.select(
        "submission_date_s3", F.datediff(F.lit(day), "submission_date_s3").alias("age_days"),
        count("n_clients"), "predicted_days", count("actual_days"), mean("mae"), "predicted_active", count("actual_active"), mean("brier"),
    )


def holdout_error_summary(evaluation: DataFrame) -> DataFrame:
    """Row count, totals, bias, mean absolute error and root mean squared error, in one row."""
    e = F.col("error")
    return evaluation.agg(
        F.count(F.lit(1)).cast("long").alias("n_clients"),
        F.coalesce(F.sum("predicted"), F.lit(0.0)).alias("predicted_total"),
        F.coalesce(F.sum("actual"), F.lit(0)).cast("long").alias("actual_total"),
        F.avg(e).alias("bias"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def conditional_expectations(evaluation: DataFrame, by: str = "frequency") -> DataFrame:
    """Mean predicted and mean actual holdout activity per past frequency (or another column)."""
    return evaluation.groupBy(by).agg(
        F.count(F.lit(1)).cast("long").alias("n_clients"),
        F.avg("predicted").alias("mean_predicted"),
        F.avg("actual").alias("mean_actual"),
    )


def frequency_fit_check(histogram: DataFrame, params, count_col: str = "n_custs") -> DataFrame:
    """Observed against expected clients per frequency for a cohort with one fixed ``n``.

    ``P(x) = C(n,x) B(a+x, b+n-x)/B(a,b) B(g, d+n)/B(g,d)
    + sum_{i=x}^{n-1} C(i,x) B(a+x, b+i-x)/B(a,b) B(g+1, d+i)/B(g,d)``, times the
    cohort size.  Raises when the histogram mixes several ``n``.
    """
    stats = histogram.agg(F.min("n"), F.max("n"), F.sum(count_col)).first()
    if stats[0] is None:
        raise ValueError("empty histogram")
    if stats[0] != stats[1]:
        raise ValueError("the frequency check needs a cohort observed over one number of opportunities")
    n, total = int(stats[0]), int(stats[2])
    p = ModelParams.of(params)
    spark = histogram.sparkSession
    lg = lgamma_sql
    a, b, g, d = (repr(float(v)) + "D" for v in p.as_tuple())
    terms = (
        spark.range(n + 1)
        .select(F.col("id").alias("frequency"))
        .withColumn("i", F.explode(F.sequence(F.col("frequency"), F.lit(n).cast("long"))))
        .selectExpr(
            "frequency",
            "i",
            # log of C(i, x) B(a+x, b+i-x)/B(a,b)
            f"{lg('CAST(i AS DOUBLE) + 1D')} - {lg('CAST(frequency AS DOUBLE) + 1D')} - {lg('CAST(i - frequency AS DOUBLE) + 1D')}"
            f" + {lg(f'{a} + frequency')} + {lg(f'{b} + CAST(i - frequency AS DOUBLE)')} - {lg(f'{a} + {b} + i')}"
            f" - {lg(a)} - {lg(b)} + {lg(f'{a} + {b}')} AS ln_seq",
            # log of B(g, d+i)/B(g,d) and B(g+1, d+i)/B(g,d)
            f"{lg(f'{d} + i')} - {lg(f'{g} + {d} + i')} + {lg(f'{g} + {d}')} - {lg(d)} AS ln_stay",
        )
        .withColumn(
            "term",
            F.when(F.col("i") == n, F.exp(F.col("ln_seq") + F.col("ln_stay"))).otherwise(
                F.exp(F.col("ln_seq") + F.col("ln_stay")) * F.lit(p.gamma) / (F.lit(p.gamma + p.delta) + F.col("i"))
            ),
        )
        .groupBy("frequency")
        .agg(F.sum("term").alias("prob"))
    )
    observed = histogram.groupBy("frequency").agg(F.sum(count_col).cast("long").alias("observed"))
    return (
        terms.join(F.broadcast(observed), "frequency", "left")
        .select(
            "frequency",
            F.coalesce("observed", F.lit(0).cast("long")).alias("observed"),
            (F.col("prob") * F.lit(float(total))).alias("expected"),
        )
    )


def mau_forecast_vs_actual(rfn_with_holdout: DataFrame, params, days: int = 28, window_days: int = 120) -> DataFrame:
    """Per first-day country: rows, expected monthly actives (sum of prob_mau) and actual actives."""
    scored = score_clients(
        rfn_with_holdout, params, (), mau_days=days, window_days=window_days, scores=["prob_mau"], publish=False
    )
    return scored.groupBy("country").agg(
        F.count(F.lit(1)).cast("long").alias("n_clients"),
        F.sum("prob_mau").alias("predicted_mau"),
        F.count(F.when(F.col("n_holdout") >= 1, 1)).cast("long").alias("actual_mau"),
    )


def expected_daily_active_forecast(activity: DataFrame, windows: Windows, params, days: int = 28) -> DataFrame:
    """Expected against observed active clients for each of the ``days`` days after the window.

    ``activity`` holds the normalised rows of the model window and the ``days`` days
    after it.  The expectation for day ``m`` is ``sum q(n) P(alive m days later)`` over
    client rows; the observation counts client rows whose client_id is active that
    day.  One pass: clients (with their holdout days, at most ``days`` each) are
    reduced to distinct patterns with a client count and one observed count per day,
    and only those patterns are scored.
    """
    from revisit.operators.summary import span_with_holdout

    p = ModelParams.of(params)
    span = span_with_holdout(activity, windows, (), keep_days=True)
    rows = span.select(
        F.datediff("max_day", "min_day").cast("long").alias("recency"),
        (F.col("n_days") - 1).cast("long").alias("frequency"),
        (F.datediff(F.lit(windows.holdout_start), F.col("min_day")) - 1).cast("long").alias("n"),
        "holdout_days",
    )
    offsets = list(range(1, days + 1))
    day_of = {m: windows.holdout_start + dt.timedelta(days=m - 1) for m in offsets}
    patterns = rows.groupBy(*PATTERN_KEYS).agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.count(F.when(F.array_contains("holdout_days", F.lit(day_of[m])), 1)).alias(f"a{m}") for m in offsets],
    )
    patterns = add_scores(patterns, p, (), scores=["prob_active"])
    a, b, g, d = (repr(float(v)) + "D" for v in p.as_tuple())
    lg = lgamma_sql
    per_offset = patterns.select(
        "frequency",
        "n",
        "n_users",
        "prob_active",
        F.explode(F.array(*[F.struct(F.lit(m).alias("day_offset"), F.col(f"a{m}").alias("actual")) for m in offsets])).alias("o"),
    ).select("frequency", "n", "n_users", "prob_active", "o.day_offset", "o.actual")
    surv = F.expr(
        f"exp({lg(f'{d} + n + day_offset')} - {lg(f'{d} + n')} - {lg(f'{g} + {d} + n + day_offset')} + {lg(f'{g} + {d} + n')})"
    )
    term = F.col("n_users") * F.col("prob_active") * surv * (F.lit(p.alpha) + F.col("frequency")) / (F.lit(p.alpha + p.beta) + F.col("n"))
    per_day = per_offset.groupBy("day_offset").agg(F.sum(term).alias("expected_active"), F.sum("actual").cast("long").alias("actual_active"))
    return per_day.select(
        F.col("day_offset").cast("int").alias("day_offset"),
        F.date_add(F.lit(windows.holdout_start), F.col("day_offset") - 1).alias("day"),
        "expected_active",
        "actual_active",
    )


def total_active_forecast(activity: DataFrame, windows: Windows, params, days: int = 28) -> DataFrame:
    """Clients expected to be active on each coming day, newcomers included, beside those that were.

    ``activity`` holds the normalised rows from ``model_days + days`` days before the forecast to
    ``days`` days after its start.  A daily figure counts clients active on that day, a monthly
    one those active on any of the ``days`` days that end on it.  As many new clients are taken
    to arrive each day as did on average over the last ``days`` days: client_ids seen in these
    but on none of the ``model_days`` days before them.

    Known clients count by history, so the model is evaluated once for each pattern.  What
    happened follows from one bitmap of days per client_id.
    """
    if not 1 <= days <= 31:
        raise ValueError("days must be between 1 and 31, as two such spans share a bitmap")
    p, start = ModelParams.of(params), windows.holdout_start
    patterns = rfn_table(activity, windows, (), with_holdout=False).groupBy(*PATTERN_KEYS).agg(F.count("n").alias("clients"))
    offsets = np.arange(1, days + 1)

    def expect(batches):
        by_n, by_t = score_sums(p, windows.model_days, offsets, 1)
        monthly = [score_sums(p, windows.model_days, (), int(m))[0]["prob_mau"] for m in offsets]
        for batch in batches:
            x, t, n, clients = (np.array(batch.column(i)) for i in range(4))
            total = by_n["total"][x, n] + (by_t["total"][x, t] - by_t["total"][x, n])
            until = [clients @ (by_n[expected_days_column(m)][x, n] / total) for m in offsets]
            # Whoever was last seen within the month counts already; the others have to return.
            month = [clients @ np.where(n - t < days - m, 1.0, again[x, n] / total) for m, again in zip(offsets, monthly)]
            yield pa.RecordBatch.from_arrays([pa.array(offsets, pa.int32()), pa.array(np.diff(until, prepend=0.0)), pa.array(month)], names=["day_offset", "dau", "mau"])

    known = patterns.select(*PATTERN_KEYS, "clients").mapInArrow(expect, "day_offset int, dau double, mau double")
    known = known.groupBy("day_offset").agg(F.sum("dau").alias("dau"), F.sum("mau").alias("mau"))

    first, day = start - dt.timedelta(days=days), F.col("submission_date")
    inside = activity.where((day >= F.lit(first - dt.timedelta(days=windows.model_days))) & (day < F.lit(start + dt.timedelta(days=days))))
    bit = F.when(day >= F.lit(first), F.expr(f"shiftleft(1L, date_diff(submission_date, date'{first}'))")).otherwise(0)
    clients = inside.groupBy("client_id").agg(F.bit_or(bit).alias("seen"), F.min(day).alias("since")).where("client_id is not null")
    month = (1 << days) - 1
    within = lambda mask: F.count_if(F.col("seen").bitwiseAND(F.lit(mask)) != 0)
    actual = clients.agg(
        F.count_if((F.col("since") >= F.lit(first)) & (F.col("seen").bitwiseAND(F.lit(month)) != 0)).alias("newcomers"),
        F.array(*(F.struct(F.lit(m).alias("day_offset"), within(1 << (days + m - 1)).alias("dau"), within(month << m).alias("mau")) for m in offsets.tolist())).alias("actual"),
    ).select((F.col("newcomers") / days).alias("arrivals"), F.inline("actual").alias("day_offset", "actual_dau", "actual_mau"))

    # A newcomer of j days ago is still there with this chance, and then active with the mean rate of use.
    later = np.arange(days - 1)
    stays = np.cumprod((p.delta + later) / (p.gamma + p.delta + later))
    active = 1 + p.alpha / (p.alpha + p.beta) * np.concatenate([[0.0], np.cumsum(stays)])
    per_arrival = F.element_at(F.array(*map(F.lit, active.tolist())), F.col("day_offset"))
    return actual.join(known, "day_offset", "left").select(
        "day_offset",
        F.date_add(F.lit(start), F.col("day_offset") - 1).alias("day"),
        (F.coalesce("dau", F.lit(0.0)) + F.col("arrivals") * per_arrival).alias("expected_dau"),
        "actual_dau",
        (F.coalesce("mau", F.lit(0.0)) + F.col("arrivals") * F.col("day_offset")).alias("expected_mau"),
        "actual_mau",
    )


# --- segments of a scored population -----------------------------------------------------


def segment_retention_summary(predictions: DataFrame, segments: Iterable[str] = ("country", "os")) -> DataFrame:
    """Per segment: client rows, mean chance still active, expected 28-day days and monthly actives."""
    return predictions.groupBy(*segments).agg(
        F.count(F.lit(1)).cast("long").alias("n_clients"),
        F.avg("prob_active").alias("mean_prob_active"),
        F.sum("e_total_days_in_next_28_days").alias("sum_expected_days_28"),
        F.sum("prob_mau").alias("sum_prob_mau"),
    )


def at_risk_top_clients(predictions: DataFrame, min_frequency: int = 20, k: int = 10, segment: str = "country") -> DataFrame:
    """Per segment, the ``k`` heavy past users least likely to still be active.

    Ordered by prob_active, then higher frequency, then client_id and sample_id.  The
    ranking filter lets Spark keep only ``k`` rows per segment on each task before
    the shuffle, so a large segment never reaches one task whole.
    """
    order = Window.partitionBy(segment).orderBy(
        F.col("prob_active").asc(), F.col("frequency").desc(), F.col("client_id").asc(), F.col("sample_id").asc()
    )
    return (
        predictions.where(F.col("frequency") >= min_frequency)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(
            segment,
            F.col("rank").cast("int").alias("rank"),
            "client_id",
            "sample_id",
            "frequency",
            "recency",
            "num_opportunities",
            "prob_active",
        )
    )


def prob_active_distribution(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Rows and mean prob_mau per bucket and equal-width prob_active bin, empty bins included."""
    bin_col = F.least(F.floor(F.col("prob_active") * bins), F.lit(bins - 1)).cast("int")
    per_bin = [
        F.struct(
            F.lit(i).alias("bin"),
            F.count_if(F.col("bin") == i).alias("n_clients"),
            F.avg(F.when(F.col("bin") == i, F.col("prob_mau"))).alias("mean_prob_mau"),
        )
        for i in range(bins)
    ]
    counts = predictions.select("sample_id", "prob_mau", bin_col.alias("bin")).groupBy("sample_id").agg(F.array(*per_bin).alias("bins"))
    return counts.select("sample_id", F.inline("bins"))


def sampled_population_totals(predictions: DataFrame, bucket: int = 42, buckets: int = 100) -> DataFrame:
    """One bucket's totals scaled by the bucket count, beside the true totals."""
    in_bucket = F.col("sample_id") == F.lit(bucket)
    t = predictions.agg(
        F.count(F.when(in_bucket, 1)).alias("s_clients"),
        F.count(F.lit(1)).alias("a_clients"),
        F.sum(F.when(in_bucket, F.col("e_total_days_in_next_28_days"))).alias("s_days"),
        F.sum("e_total_days_in_next_28_days").alias("a_days"),
        F.sum(F.when(in_bucket, F.col("prob_mau"))).alias("s_mau"),
        F.sum("prob_mau").alias("a_mau"),
    )
    scale = float(buckets)
    rows = F.array(
        F.struct(F.lit("clients").alias("measure"), (F.col("s_clients") * scale).cast("double").alias("estimate"), F.col("a_clients").cast("double").alias("actual")),
        F.struct(F.lit("expected_days_28").alias("measure"), (F.coalesce("s_days", F.lit(0.0)) * scale).alias("estimate"), F.coalesce("a_days", F.lit(0.0)).alias("actual")),
        F.struct(F.lit("mau").alias("measure"), (F.coalesce("s_mau", F.lit(0.0)) * scale).alias("estimate"), F.coalesce("a_mau", F.lit(0.0)).alias("actual")),
    )
    return t.select(F.inline(rows)).withColumn(
        "relative_error", (F.col("estimate") - F.col("actual")) / F.col("actual")
    )


def approx_score_quantiles(predictions: DataFrame, segment: str = "country", accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate 10th, 50th and 90th percentiles of prob_active per segment.

    ``percentile_approx`` keeps a bounded sketch per segment (rank error about
    1/accuracy) and returns values from the data.
    """
    q = F.percentile_approx("prob_active", [0.1, 0.5, 0.9], accuracy)
    return predictions.groupBy(segment).agg(F.count(F.lit(1)).cast("long").alias("n_clients"), q.alias("q")).select(
        segment, "n_clients", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")
    )


# --- parameter history ----------------------------------------------------------------


def param_history_changes(params: DataFrame) -> DataFrame:
    """Relative change of each parameter from one fit date to the next present one.

    The history holds one row per fit date, so ordering it is a small
    single-partition window.
    """
    w = Window.orderBy("submission_date_s3")
    prev = {c: F.lag(c).over(w) for c in ("submission_date_s3", "alpha", "beta", "gamma", "delta")}
    return (
        params.select(
            "submission_date_s3",
            prev["submission_date_s3"].alias("prev_date"),
            *[((F.col(c) - prev[c]) / prev[c]).alias(f"change_{c}") for c in ("alpha", "beta", "gamma", "delta")],
        )
        .where(F.col("prev_date").isNotNull())
        .select(
            "submission_date_s3",
            "prev_date",
            F.datediff("submission_date_s3", "prev_date").cast("int").alias("days_between"),
            "change_alpha",
            "change_beta",
            "change_gamma",
            "change_delta",
        )
    )


def score_drift(before: DataFrame, after: DataFrame, scores: Iterable[str], segments: Iterable[str] = ("country", "os")) -> DataFrame:
    """Mean of every score per segment on two prediction dates, and their ratio.

    A null segment value is a value of its own.  Segments found on one date only are kept,
    with a count of 0 and null means for the other.
    """
    names, keys = list(scores), list(segments)
    rows = before.select(*keys, *names, F.lit(False).alias("later")).unionByName(
        after.select(*keys, *names, F.lit(True).alias("later"))
    )
    later = F.col("later")
    means = [
        F.struct(
            F.lit(name).alias("score"),
            F.avg(F.when(~later, F.col(name))).alias("mean_before"),
            F.avg(F.when(later, F.col(name))).alias("mean_after"),
        )
        for name in names
    ]
    wide = rows.groupBy(*keys).agg(
        F.count_if(~later).alias("n_before"), F.count_if(later).alias("n_after"), F.array(*means).alias("means")
    )
    return (
        wide.select(*keys, "n_before", "n_after", F.inline("means"))
        .select(*keys, "score", "n_before", "n_after", "mean_before", "mean_after")
        .withColumn("ratio", F.try_divide("mean_after", "mean_before"))
    )
