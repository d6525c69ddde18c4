"""Dated parameter and prediction stores on any Hadoop-compatible file system.

Layouts:

* parameters: ``<root>/submission_date_s3=yyyy-MM-dd/`` holding one Parquet file of
  ``alpha, beta, gamma, delta``;
* predictions: ``<root>/submission_date_s3=yyyy-MM-dd/sample_id=k/``.

Roots may be ``s3a://``, ``gs://``, ``file://`` or plain paths; Spark resolves the
scheme.  Writes replace exactly one date directory (a static overwrite of that
directory), so other dates are never touched and buckets of an older run of the same
date never linger.  A date directory is complete once its ``_SUCCESS`` marker exists,
which the output committer writes only after every task has committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from revisit.functions.dates import to_date
from revisit.functions.model import ModelParams

PARAM_NAMES = ("alpha", "beta", "gamma", "delta")
PARAM_SCHEMA = "alpha double, beta double, gamma double, delta double, submission_date_s3 date"
DATE_COLUMN = "submission_date_s3"

# Schemes the stores accept in a (scheme, bucket, prefix) location.
STORE_SCHEMES = ("s3", "s3a", "gs", "file")


def store_root(scheme: str, bucket: str, prefix: str) -> str:
    """``scheme://bucket/prefix``; ``s3`` is read through the ``s3a`` connector."""
    if scheme not in STORE_SCHEMES:
        raise ValueError(f"unsupported store scheme {scheme!r}; expected one of {', '.join(STORE_SCHEMES)}")
    scheme = "s3a" if scheme == "s3" else scheme
    path = "/".join(p.strip("/") for p in (bucket, prefix) if p)
    return f"{scheme}:///{path}" if scheme == "file" else f"{scheme}://{path}"


def date_dir(root: str, day) -> str:
    return f"{root.rstrip('/')}/{DATE_COLUMN}={to_date(day).isoformat()}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, directory: str) -> bool:
    """True once a write into ``directory`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{directory.rstrip('/')}/_SUCCESS")


def committed_at(spark: SparkSession, directory: str) -> int:
    """When a write into ``directory`` committed, in milliseconds."""
    fs, hpath = _fs_path(spark, f"{directory.rstrip('/')}/_SUCCESS")
    return fs.getFileStatus(hpath).getModificationTime()


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """The folders directly below ``root`` whose write committed, by name; none if there is no ``root``."""
    if not path_exists(spark, root):
        return []
    fs, hpath = _fs_path(spark, root)
    return [p for p in sorted(str(f.getPath()) for f in fs.listStatus(hpath) if f.isDirectory()) if is_complete(spark, p)]


# --- parameters -----------------------------------------------------------------


def params_frame(spark: SparkSession, params, day=None) -> DataFrame:
    """A one-row parameter DataFrame (with its date when ``day`` is given)."""
    p = ModelParams.of(params)
    if day is None:
        return spark.createDataFrame([p.as_tuple()], "alpha double, beta double, gamma double, delta double")
    return spark.createDataFrame([(*p.as_tuple(), to_date(day))], PARAM_SCHEMA)


def write_params(params: DataFrame, root: str, day) -> str:
    """Save parameter rows as one file under ``<root>/submission_date_s3=<day>``, replacing only that day.

    Columns beyond the four parameters (such as the fit's client count) are kept.
    """
    path = date_dir(root, day)
    extra = [c for c in params.columns if c not in PARAM_NAMES and c != DATE_COLUMN]
    (
        params.select(*[F.col(c).cast("double") for c in PARAM_NAMES], *extra)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )
    return path


def read_params(spark: SparkSession, root: str) -> DataFrame:
    """The whole parameter history; each fit date comes from its directory name."""
    try:
        return spark.read.schema(PARAM_SCHEMA).option("basePath", root).parquet(root).select(
            DATE_COLUMN, *PARAM_NAMES
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"parameter store not found: {root}") from exc
        raise


def latest_params(params: DataFrame, run_date, store: str = "parameter store") -> DataFrame:
    """The parameter row with the newest date on or before ``run_date``.

    Raises ``LookupError`` naming the store and date when no row qualifies.
    """
    day = to_date(run_date)
    newest = params.where(F.col(DATE_COLUMN) <= F.lit(day)).orderBy(F.col(DATE_COLUMN).desc()).limit(1)
    rows = newest.collect()
    if not rows:
        raise LookupError(f"no model parameters dated on or before {day.isoformat()} in {store}")
    return params.sparkSession.createDataFrame(rows, newest.schema)


def latest_param_values(params: DataFrame, run_date, store: str = "parameter store") -> ModelParams:
    """The four numbers of ``latest_params``, for use as literals in scoring plans."""
    return ModelParams.of(latest_params(params, run_date, store).first())


def params_asof_dates(params: DataFrame, start, end) -> DataFrame:
    """For each day ``start..end``, the parameter row a scoring run on that day would use.

    Each parameter row covers the days from its date up to the day before the next
    fit date; days before the first fit are absent.  The history holds one row per
    fit date, so ordering it for the next date is a small single-partition window.
    """
    lo, hi = to_date(start), to_date(end)
    from pyspark.sql import Window

    nxt = F.lead(DATE_COLUMN).over(Window.orderBy(DATE_COLUMN))
    spans = params.where(F.col(DATE_COLUMN) <= F.lit(hi)).select(
        F.col(DATE_COLUMN).alias("params_date"),
        *PARAM_NAMES,
        F.coalesce(F.date_sub(nxt, 1), F.lit(hi)).alias("valid_to"),
    )
    first = F.greatest(F.col("params_date"), F.lit(lo))
    last = F.least(F.col("valid_to"), F.lit(hi))
    return (
        spans.where(first <= last)
        .select(F.explode(F.sequence(first, last)).alias("run_date"), "params_date", *PARAM_NAMES)
        .select("run_date", "params_date", *PARAM_NAMES)
    )


# --- predictions ----------------------------------------------------------------


def write_predictions(predictions: DataFrame, root: str, day) -> str:
    """Write one date's scores under ``<root>/submission_date_s3=<day>/sample_id=k``.

    The date directory is replaced wholly.  Rows are rebalanced by bucket first so each
    task writes few files.
    """
    path = date_dir(root, day)
    (
        predictions.hint("rebalance", "sample_id")
        .write.partitionBy("sample_id")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )
    return path


def read_predictions(spark: SparkSession, root: str, day=None, schema: StructType | None = None) -> DataFrame:
    """Read back a prediction store, or one date of it, with the date and bucket from directory names.

    A date written without rows can only be read with the ``schema`` it was written with.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField(DATE_COLUMN, DateType())]))
    if day is None:
        return reader.parquet(root)
    return reader.option("basePath", root).parquet(date_dir(root, day))


def stored_predictions(spark: SparkSession, root: str, day) -> DataFrame:
    """The scores stored for a date; raises ``FileNotFoundError`` when that date was never fully written."""
    if not is_complete(spark, date_dir(root, day)):
        raise FileNotFoundError(f"no predictions for {to_date(day)} in {root}")
    return read_predictions(spark, root, day)


def preview_predictions(spark: SparkSession, root: str, day, rows: int = 5) -> DataFrame:
    """The ``rows`` rows of a written date with the smallest (client_id, sample_id), for a quick check."""
    df = read_predictions(spark, root, day).drop(DATE_COLUMN)
    return df.orderBy("client_id", "sample_id").limit(rows)


def dates_between(start, end, step_days: int = 1) -> list[dt.date]:
    lo, hi = to_date(start), to_date(end)
    out = []
    while lo <= hi:
        out.append(lo)
        lo += dt.timedelta(days=step_days)
    return out
