"""The nightly jobs: fit the model parameters, score every client, and backfill both.

* ``fit_job``: summarise one bucket's clients over the ``W`` days before the run
  date (the run date itself is excluded), keep a deterministic hash sample of whole
  clients, refuse to fit unless strictly more than ``minimum`` clients remain, fit
  the four parameters and save them under the run date.
* ``predict_job``: summarise every client over the ``W`` days ending on the run date
  (included), look up the newest parameters dated on or before it, add the eight
  scores and write them partitioned by bucket under the run date.
* ``predict_backfill`` / ``fit_backfill``: run those for a range of dates, skipping
  dates whose output already committed, so a stopped backfill resumes where it was.  The
  activity is read once into client histories, from which every date's summary is cut.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.dates import Windows, to_date
from revisit.functions.model import DEFAULT_HORIZONS, ModelParams, expected_days_column
from revisit.operators.fitting import (
    DEFAULT_PENALTY,
    HIST_KEYS,
    START_VALUES,
    check_population,
    converged,
    fit_histograms,
    sample_clients,
    too_few_clients,
)
from revisit.operators.scoring import score_by_set, score_clients, score_names
from revisit.operators.summary import client_histories, history_summary, pattern_histogram, rfn_table
from revisit.sources.activity import (
    DEFAULT_DIMENSIONS,
    DEFAULT_POPULATION,
    CatalogSource,
    WarehouseSource,
    extract_activity,
    normalize_buckets,
    resolve_source,
    scan_typed_dates,
)
from revisit.sources.session import reliable_checkpoint
from revisit.sources.store import (
    DATE_COLUMN,
    PARAM_NAMES,
    date_dir,
    dates_between,
    is_complete,
    latest_param_values,
    read_params,
    read_predictions,
    write_params,
    write_predictions,
)

log = logging.getLogger(__name__)

PREDICTION_KEYS = ("client_id", "sample_id", "recency", "frequency", "num_opportunities", "max_day", "min_day")


@dataclass(frozen=True)
class ActivityInput:
    """Which activity table a job reads and how.

    ``source`` is ``catalog`` or ``warehouse``; the matching settings must be given.
    ``arrived_by`` (warehouse only) keeps rows that had landed by that time, to
    reproduce what an earlier run saw.  ``stage`` saves the warehouse extract first.
    """

    source: str = "catalog"
    catalog: CatalogSource | None = None
    warehouse: WarehouseSource | None = None
    population: Mapping[str, str] | None = field(default_factory=lambda: dict(DEFAULT_POPULATION))
    arrived_by: dt.datetime | None = None
    stage: bool = False

    def validate(self) -> None:
        resolve_source(self.source, self.catalog, self.warehouse)

    def extract(self, spark: SparkSession, lo, hi, buckets=None, dimensions: Iterable[str] = ()) -> DataFrame:
        if self.arrived_by is not None:
            if self.source != "warehouse":
                raise ValueError("arrival cutoffs need the warehouse source, which records arrival times")
            raw = self.warehouse.read(spark).where(F.col("ingested_at") <= F.lit(self.arrived_by))
            return scan_typed_dates(raw, lo, hi, buckets, dimensions, self.population)
        return extract_activity(
            spark,
            lo,
            hi,
            self.source,
            self.catalog,
            self.warehouse,
            buckets,
            dimensions,
            self.population,
            self.stage,
        )


def _params_source(spark: SparkSession, params) -> tuple[DataFrame, str]:
    if isinstance(params, DataFrame):
        return params, "the given parameter table"
    return read_params(spark, params), str(params)


# --- fit ------------------------------------------------------------------------------


def fit_summary(
    spark: SparkSession,
    run_date,
    activity: ActivityInput,
    model_days: int = 120,
    buckets=(42,),
    fraction: float = 0.1,
    seed=0,
) -> DataFrame:
    """The sampled pattern histogram a fit on ``run_date`` uses (``recency, frequency, n, n_custs``)."""
    windows = Windows(run_date, model_days, 0)
    rows = activity.extract(spark, windows.model_start, windows.holdout_start, buckets)
    rfn = rfn_table(rows, windows, (), with_holdout=False)
    return pattern_histogram(sample_clients(rfn, fraction, seed)).withColumnRenamed("n_users", "n_custs")


def fit_job(
    spark: SparkSession,
    run_date,
    param_root: str,
    activity: ActivityInput,
    model_days: int = 120,
    buckets=(42,),
    fraction: float = 0.1,
    seed=0,
    minimum: int = 50000,
    penalty: float = DEFAULT_PENALTY,
    start=START_VALUES,
) -> DataFrame:
    """Fit the parameters for ``run_date`` and save them under ``<param_root>/submission_date_s3=<run_date>``.

    Saves nothing and raises ``TooFewClients`` unless strictly more than ``minimum`` sampled
    clients are available, or ``FitNotConverged`` when the fit stops before the minimum.
    Returns the saved row with ``n_users``.
    """
    day = to_date(run_date)
    activity.validate()
    normalize_buckets(buckets)
    hist = reliable_checkpoint(fit_summary(spark, day, activity, model_days, buckets, fraction, seed))
    n_users = check_population(hist, minimum, "n_custs")
    save_fit(spark, param_root, day, converged(fit_histograms(hist, (), penalty, start))[0] | {"n_users": n_users})
    return read_fit(spark, param_root, [day])


def save_fit(spark: SparkSession, param_root: str, day: dt.date, fit: Mapping) -> None:
    """Save one fit's parameters and client count under its date."""
    row = [tuple(fit[c] for c in (*PARAM_NAMES, "n_users"))]
    write_params(spark.createDataFrame(row, "alpha double, beta double, gamma double, delta double, n_users bigint"), param_root, day)


def read_fit(spark: SparkSession, param_root: str, days: Iterable) -> DataFrame:
    """Saved fit rows (with ``n_users``) for the given dates."""
    wanted = [to_date(d) for d in days]
    df = spark.read.schema(
        "alpha double, beta double, gamma double, delta double, n_users bigint, submission_date_s3 date"
    ).option("basePath", param_root).parquet(param_root)
    return df.where(F.col(DATE_COLUMN).isin(wanted)).select(DATE_COLUMN, *PARAM_NAMES, "n_users")


@dataclass
class BackfillResult:
    rows: DataFrame
    ran: list[dt.date]
    skipped: list[dt.date]
    failed: dict[dt.date, str]


def fit_backfill(
    spark: SparkSession,
    start,
    end,
    param_root: str,
    activity: ActivityInput,
    every_days: int = 7,
    force: bool = False,
    model_days: int = 120,
    buckets=(42,),
    fraction: float = 0.1,
    seed=0,
    minimum: int = 50000,
    penalty: float = DEFAULT_PENALTY,
    start_values=START_VALUES,
) -> BackfillResult:
    """Fit every ``every_days`` days from ``start`` through ``end``, each date as ``fit_job`` would.

    The activity is read once and all dates are fitted together.  Dates already saved are
    skipped unless ``force``.  A date with too few clients, or whose fit stops before the
    minimum, is reported and saves nothing, and the other dates still run.
    """
    activity.validate()
    normalize_buckets(buckets)
    ran, skipped, failed = [], [], {}
    for day in dates_between(start, end, every_days):
        (skipped if not force and is_complete(spark, date_dir(param_root, day)) else ran).append(day)
    if ran:
        rows = activity.extract(spark, Windows(ran[0], model_days).model_start, ran[-1], buckets)
        run_dates = F.explode(F.array(*map(F.lit, ran))).alias("run_date")
        histories = sample_clients(client_histories(rows), fraction, seed).select("*", run_dates)
        summaries = history_summary(histories, F.date_sub("run_date", model_days), F.col("run_date"), keep=["run_date"])
        hist = reliable_checkpoint(summaries.groupBy("run_date", *HIST_KEYS).agg(F.count("n").alias("n_custs")))
        clients = dict(hist.groupBy("run_date").agg(F.sum("n_custs")).collect())
        failed = {day: too_few_clients(clients.get(day, 0), minimum) for day in ran if clients.get(day, 0) <= minimum}
        enough = hist.where(~F.col("run_date").isin(list(failed))) if failed else hist
        for fit in fit_histograms(enough, ["run_date"], penalty, start_values) if len(failed) < len(ran) else []:
            if fit["converged"]:
                save_fit(spark, param_root, fit["run_date"], fit)
            else:
                failed[fit["run_date"]] = "the fit did not reach the minimum"
        for day, why in failed.items():
            log.warning("fit for %s skipped: %s", day, why)
        ran = [day for day in ran if day not in failed]
    if not ran and not skipped:
        rows = spark.createDataFrame(
            [], "submission_date_s3 date, alpha double, beta double, gamma double, delta double, n_users bigint"
        )
    else:
        rows = read_fit(spark, param_root, ran + skipped)
    return BackfillResult(rows, ran, skipped, failed)


# --- predict ----------------------------------------------------------------------------


def client_summary(
    spark: SparkSession,
    run_date,
    activity: ActivityInput,
    model_days: int = 120,
    buckets=None,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
) -> DataFrame:
    """R/F/N with first-day dimensions over the ``model_days`` days ending on ``run_date``."""
    windows = Windows.ending_on(run_date, model_days, 0)
    dims = list(dimensions)
    rows = activity.extract(spark, windows.model_start, windows.holdout_start, buckets, dims)
    return rfn_table(rows, windows, dims, with_holdout=False)


def predictions(
    spark: SparkSession,
    run_date,
    params,
    activity: ActivityInput,
    model_days: int = 120,
    buckets=None,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Scores for every client as of ``run_date``, without writing them.

    ``params`` is a parameter store root or a DataFrame with the store's columns; the
    newest row dated on or before the run date is used.
    """
    activity.validate()
    normalize_buckets(buckets)
    table, store = _params_source(spark, params)
    values = latest_param_values(table, run_date, store)
    rfn = client_summary(spark, run_date, activity, model_days, buckets, dimensions)
    return scored_summary(rfn, values, model_days, horizons)


def scored_summary(
    rfn: DataFrame,
    params,
    model_days: int,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Published scores for an R/F/N table built with a ``model_days`` window."""
    horizons = tuple(horizons)
    scored = score_clients(rfn, ModelParams.of(params), horizons, window_days=model_days)
    dims = [c for c in scored.columns if c not in PREDICTION_KEYS and c not in score_names(horizons)]
    return scored.select(*PREDICTION_KEYS, *dims, *score_names(horizons))


def predict_job(
    spark: SparkSession,
    run_date,
    params,
    pred_root: str,
    activity: ActivityInput,
    model_days: int = 120,
    buckets=None,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
    preview_rows: int = 5,
) -> DataFrame:
    """Score every client as of ``run_date`` and write ``<pred_root>/submission_date_s3=R/sample_id=k``.

    Rerunning a date replaces its whole directory and leaves other dates alone.
    Returns the rows read back from the written output (none if no client matched), and
    logs a short preview.
    """
    scored = predictions(spark, run_date, params, activity, model_days, buckets, dimensions, horizons)
    columns = scored.columns
    write_predictions(scored, pred_root, run_date)
    back = read_predictions(spark, pred_root, run_date, scored.schema).select(*columns)
    if preview_rows:
        first = back.orderBy("client_id", "sample_id").limit(preview_rows).collect()
        log.info("written %s:\n%s", date_dir(pred_root, run_date), "\n".join(map(str, first)))
    return back


def predict_backfill(
    spark: SparkSession,
    start,
    end,
    params,
    pred_root: str,
    activity: ActivityInput,
    force: bool = False,
    model_days: int = 120,
    buckets=None,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> BackfillResult:
    """Write what ``predict_job`` would for each date ``start..end``, each with its own as-of parameters.

    The activity is read once.  A date counts as done only once its write committed; done
    dates are skipped unless ``force``, and an interrupted date is redone in full.
    """
    activity.validate()
    normalize_buckets(buckets)
    table, store = _params_source(spark, params)
    dims, days = list(dimensions), dates_between(start, end)
    ran = [day for day in days if force or not is_complete(spark, date_dir(pred_root, day))]
    if ran:
        first, last = (Windows.ending_on(day, model_days) for day in (ran[0], ran[-1]))
        rows = activity.extract(spark, first.model_start, last.holdout_start, buckets, dims)
        histories = reliable_checkpoint(client_histories(rows, dims))
        for day in ran:
            w = Windows.ending_on(day, model_days)
            rfn = history_summary(histories, F.lit(w.model_start), F.lit(w.holdout_start), dims)
            scored = scored_summary(rfn, latest_param_values(table, day, store), model_days, horizons)
            write_predictions(scored, pred_root, day)
    rows = read_predictions(spark, pred_root).where(F.col(DATE_COLUMN).isin(days))
    return BackfillResult(rows, ran, [day for day in days if day not in ran], {})


def predict_by_country(
    spark: SparkSession,
    run_date,
    param_root: str,
    pred_root: str,
    activity: ActivityInput,
    minimum: int = 50000,
    model_days: int = 120,
    penalty: float = DEFAULT_PENALTY,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """``predict_job`` with parameters fitted to each client's own country.

    All clients of the ``model_days`` days before the run date are fitted, once together and
    once for each country with more than ``minimum`` of them.  Clients of other countries are
    scored with the common parameters, and so are those of a country whose clients have no best
    fit (all may have used it once, say), which is logged.  A client's country is that of its
    first day; countries are compared exactly, and null is one of them.

    All parameters are saved under the run date in ``param_root``, with ``country``,
    ``own_parameters`` (false for the common set) and ``n_users``.  Returns the scores read back,
    where ``own_parameters`` tells whose were used.
    """
    day, dims, horizons = to_date(run_date), list(dict.fromkeys([*dimensions, "country"])), tuple(horizons)
    activity.validate()
    windows = Windows(day, model_days, 0)
    rows = activity.extract(spark, windows.model_start, windows.holdout_start, None, ["country"])
    hist = reliable_checkpoint(rfn_table(rows, windows, ["country"], with_holdout=False).groupBy("country", *HIST_KEYS).agg(F.count("n").alias("n_custs")))
    check_population(hist, 0, "n_custs")
    large = hist.groupBy("country").agg(F.sum("n_custs").alias("clients")).where(F.col("clients") > minimum).select(F.col("country").alias("of"))
    own = hist.join(large, F.col("country").eqNullSafe(F.col("of")), "left_semi").withColumn("own_parameters", F.lit(True))
    common = hist.groupBy(*HIST_KEYS).agg(F.sum("n_custs").alias("n_custs")).select(
        F.lit(None).cast("string").alias("country"), *HIST_KEYS, "n_custs", F.lit(False).alias("own_parameters")
    )
    fits = fit_histograms(own.unionByName(common), ["country", "own_parameters"], penalty)
    # The common set comes first and must have converged.
    fits = converged([fit for fit in fits if not fit["own_parameters"]]) + [fit for fit in fits if fit["own_parameters"]]
    for fit in fits:
        if not fit["converged"]:
            log.warning("clients of %s get the common parameters: their fit did not reach a minimum", fit["country"])
    fits = [fit for fit in fits if fit["converged"]]
    saved = [tuple(fit[c] for c in (*PARAM_NAMES, "country", "own_parameters", "n_users")) for fit in fits]
    schema = ", ".join(f"{c} double" for c in PARAM_NAMES) + ", country string, own_parameters boolean, n_users bigint"
    write_params(spark.createDataFrame(saved, schema), param_root, day)

    own = [fit["country"] for fit in fits[1:]]
    numbers = spark.createDataFrame(pa.table({"of": pa.array(own, pa.string()), "number": pa.array(range(1, len(fits)), pa.int32())}))
    clients = client_summary(spark, day, activity, model_days, None, dims)
    clients = clients.join(numbers, F.col("country").eqNullSafe(F.col("of")), "left").drop("of").withColumn("number", F.coalesce("number", F.lit(0)))
    scored = score_by_set(clients, "number", {i: ModelParams.of(fit) for i, fit in enumerate(fits)}, horizons, window_days=model_days)
    scored = scored.select(*PREDICTION_KEYS, *dims, (F.col("number") > 0).alias("own_parameters"), *score_names(horizons))
    write_predictions(scored, pred_root, day)
    return read_predictions(spark, pred_root, day, scored.schema).select(*scored.columns)


def score_client_days(
    client_days: DataFrame,
    run_date,
    params,
    model_days: int = 120,
    horizons: Iterable[int] = DEFAULT_HORIZONS,
) -> DataFrame:
    """Scores as of ``run_date`` from a curated client-day table (one row per active client-day).

    ``params`` is a parameter table; the newest row dated on or before the run date is used.
    """
    spark = client_days.sparkSession
    table, store = _params_source(spark, params)
    values = latest_param_values(table, run_date, store)
    windows = Windows.ending_on(run_date, model_days, 0)
    rows = client_days.where(
        (F.col("submission_date") >= F.lit(windows.model_start)) & (F.col("submission_date") < F.lit(windows.holdout_start))
    ).select("client_id", "sample_id", "submission_date")
    return scored_summary(rfn_table(rows, windows, (), with_holdout=False), values, model_days, horizons)


def fit_holdout_check(
    spark: SparkSession,
    run_date,
    activity: ActivityInput,
    model_days: int = 120,
    holdout_days: int = 28,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit with the last ``holdout_days`` before ``run_date`` held back, and set the activity it implies beside the actual one.

    All clients seen before the holdout count.  Nothing is saved to a parameter store.
    Raises ``FitNotConverged`` when the fit stops before it reaches the minimum.
    """
    day = to_date(run_date)
    windows = Windows(day - dt.timedelta(days=holdout_days), model_days, holdout_days)
    rfn = rfn_table(activity.extract(spark, windows.model_start, windows.extract_end, None), windows)
    patterns = reliable_checkpoint(
        rfn.groupBy("recency", "frequency", "n").agg(
            F.count("n").alias("n_custs"), F.sum("n_holdout").alias("days"), F.count_if(F.col("n_holdout") >= 1).alias("active")
        )
    )
    check_population(patterns, 0, "n_custs")
    fit = converged(fit_histograms(patterns, (), penalty))[0]
    expected = expected_days_column(holdout_days)
    scored = score_clients(
        patterns, [fit[name] for name in PARAM_NAMES], (holdout_days,), holdout_days, window_days=model_days,
        scores=[expected, "prob_mau"], publish=False,
    )
    return scored.agg(
        F.sum("n_custs").alias("n_users"),
        F.sum(F.col("n_custs") * F.col(expected)).alias("predicted_days"),
        F.sum("days").alias("actual_days"),
        F.sum(F.col("n_custs") * F.col("prob_mau")).alias("predicted_active"),
        F.sum("active").alias("actual_active"),
    ).select(F.lit(day).alias(DATE_COLUMN), *(F.lit(fit[name]).alias(name) for name in PARAM_NAMES), "*")


def roll_last_seen(spark: SparkSession, activity: ActivityInput, root: str, start, end, redo: bool = False) -> DataFrame:
    """Each client's last 28 days of activity on every day ``start..end``, one saved table per day.

    ``days_seen`` has one bit per day, the lowest for the day itself.  A day is carried
    forward from the table of the day before and reads only its own activity; the first
    day, with no such table, reads 28 days.  Finished days are skipped, so a stopped run
    resumes; with ``redo`` the days given are replaced, and no others.
    """
    keys, whole = ["client_id", "sample_id"], (1 << 28) - 1
    schema = "client_id string, sample_id int, days_seen bigint"
    days = dates_between(start, end)
    for day in days:
        path, previous = date_dir(root, day), date_dir(root, day - dt.timedelta(days=1))
        if is_complete(spark, path) and not redo:
            continue
        carried = is_complete(spark, previous)
        rows = activity.extract(spark, day if carried else day - dt.timedelta(days=27), day + dt.timedelta(days=1), None)
        seen = rows.select(*keys, F.expr(f"shiftleft(1L, date_diff(date'{day}', submission_date))").alias("days_seen"))
        if carried:
            older = spark.read.schema(schema).parquet(previous)
            seen = seen.unionByName(older.withColumn("days_seen", F.shiftleft("days_seen", 1).bitwiseAND(F.lit(whole))))
        seen.groupBy(*keys).agg(F.bit_or("days_seen").alias("days_seen")).where("days_seen <> 0").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
    saved = spark.read.schema(f"{schema}, {DATE_COLUMN} date").option("basePath", root).parquet(*(date_dir(root, d) for d in days))
    return saved.select(
        F.col(DATE_COLUMN).alias("submission_date"),
        *keys,
        "days_seen",
        F.expr("bit_count((days_seen & -days_seen) - 1)").alias("days_since_seen"),
        F.expr("bit_count(days_seen & 127)").alias("active_days_7"),
        F.expr("bit_count(days_seen)").alias("active_days_28"),
    )
