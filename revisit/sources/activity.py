"""Reading daily client activity into the normalised ``client_id, sample_id, submission_date, *dims`` form.

Two physical forms of the same daily table are supported:

* the **catalog** form, where every column is text and the day is ``yyyyMMdd``
  (``submission_date_s3``), and
* the **warehouse** form, with a real ``submission_date`` date and an integer
  ``sample_id`` (plus an ``ingested_at`` arrival time that the extract ignores).

Both extracts filter raw columns with literals of their own type first, so the
date range reaches the Parquet scan as a pushed filter (and prunes partitions
when the table is partitioned by day), then parse and validate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.functions.dates import compact, parse_bucket, parse_compact_day, to_date

# The slowly changing dimensions a scoring run carries by default.
DEFAULT_DIMENSIONS = ("locale", "normalized_channel", "os", "normalized_os_version", "country")

# The population scored by default: the main desktop product on the release channel.
DEFAULT_POPULATION = {"app_name": "Lumen", "channel": "release"}

SOURCES = ("catalog", "warehouse")


def normalize_buckets(buckets) -> tuple[int, ...] | None:
    """Read a bucket selection: a list, range, scalar, or numeric strings.

    ``None`` or an empty selection means every bucket and returns ``None``.  Any value
    outside 0..99 raises ``ValueError`` naming the bad values.
    """
    if buckets is None:
        return None
    if isinstance(buckets, (str, int)) or not isinstance(buckets, Iterable):
        buckets = [buckets]
    values = []
    bad = []
    for raw in buckets:
        try:
            value = int(str(raw).strip()) if not isinstance(raw, int) else int(raw)
        except ValueError:
            bad.append(raw)
            continue
        (values if 0 <= value <= 99 else bad).append(value)
    if bad:
        raise ValueError(f"sample buckets {sorted(map(str, bad))} are outside the valid range 0..99")
    return tuple(sorted(set(values))) or None


def population_filter(population: Mapping[str, str] | None) -> Column:
    """Exact match on each ``column: value`` pair (case and spaces matter; null never matches)."""
    cond = F.lit(True)
    for column, value in (population or {}).items():
        cond = cond & (F.col(column) == F.lit(value))
    return cond


def filter_sample_buckets(df: DataFrame, buckets, column: str = "sample_id") -> DataFrame:
    """Keep rows whose bucket is listed; an empty selection keeps all.  Validates first."""
    ids = normalize_buckets(buckets)
    if ids is None:
        return df
    return df.where(F.col(column).isin(list(ids)))


def filter_countries(df: DataFrame, countries: Iterable[str] = ("GB",), column: str = "country") -> DataFrame:
    """Keep rows whose country is listed, compared exactly; null never matches."""
    return df.where(F.col(column).isin([str(c) for c in countries]))


def scan_compact_dates(
    raw: DataFrame,
    lo,
    hi,
    buckets=None,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
    population: Mapping[str, str] | None = DEFAULT_POPULATION,
) -> DataFrame:
    """Population rows with ``lo <= day < hi`` from the catalog (all-text) form; None leaves that end open.

    The day is ``submission_date_s3`` read strictly as ``yyyyMMdd``; rows whose day or
    bucket does not parse are dropped, never an error.  Repeated rows stay repeated.
    """
    ids = normalize_buckets(buckets)
    dims = list(dimensions)
    # Valid days are 8 digits, whose text order is date order, so this text range
    # keeps every valid in-range row and is pushed down to the scan.
    cond, in_range = population_filter(population), F.lit(True)
    if lo is not None:
        cond = cond & (F.col("submission_date_s3") >= F.lit(compact(lo)))
        in_range = in_range & (F.col("submission_date") >= F.lit(to_date(lo)))
    if hi is not None:
        cond = cond & (F.col("submission_date_s3") < F.lit(compact(hi)))
        in_range = in_range & (F.col("submission_date") < F.lit(to_date(hi)))
    if ids is not None:
        cond = cond & raw_bucket_filter(ids)
    df = raw.where(cond)
    df = df.select(
        F.col("client_id"),
        parse_bucket(F.col("sample_id")).alias("sample_id"),
        parse_compact_day(F.col("submission_date_s3")).alias("submission_date"),
        *dims,
    )
    df = df.where(F.col("sample_id").isNotNull() & F.col("submission_date").isNotNull() & in_range)
    if ids is not None:
        df = df.where(F.col("sample_id").isin(list(ids)))
    return df


def raw_bucket_filter(ids) -> Column:
    """Text filter on the raw bucket column keeping every row a bucket selection could keep.

    Canonical texts (``"0"`` .. ``"99"``) must be listed; any other text is left for
    the exact parse.  On a table partitioned by bucket this prunes the other buckets'
    partitions.
    """
    raw = F.col("sample_id")
    return raw.isin([str(i) for i in ids]) | ~raw.rlike("^(0|[1-9][0-9]?)$")


def scan_typed_dates(
    raw: DataFrame,
    lo,
    hi,
    buckets=None,
    dimensions: Iterable[str] = DEFAULT_DIMENSIONS,
    population: Mapping[str, str] | None = DEFAULT_POPULATION,
) -> DataFrame:
    """Population rows with ``lo <= day < hi`` from the warehouse (typed) form.

    Rows without a bucket are dropped; ``ingested_at`` is not returned, and
    redelivered rows stay repeated.
    """
    ids = normalize_buckets(buckets)
    lo, hi = to_date(lo), to_date(hi)
    cond = (
        (F.col("submission_date") >= F.lit(lo))
        & (F.col("submission_date") < F.lit(hi))
        & F.col("sample_id").between(0, 99)
        & population_filter(population)
    )
    if ids is not None:
        cond = cond & F.col("sample_id").isin(list(ids))
    return raw.where(cond).select(
        "client_id",
        F.col("sample_id").cast("int").alias("sample_id"),
        F.col("submission_date").cast("date").alias("submission_date"),
        *dimensions,
    )


@dataclass(frozen=True)
class WarehouseSource:
    """Where the warehouse form of the activity table lives.

    ``location`` is a path or table name, ``format`` a Spark data source name
    (``parquet`` by default; ``table`` reads a catalog table).  Every field must be
    filled in; ``staging_root``, when given, is where ``stage_activity`` keeps extracts.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    staging_root: str | None = None

    def validate(self) -> None:
        missing = [name for name in ("location", "format") if not getattr(self, name)]
        if self.staging_root is not None and not self.staging_root:
            missing.append("staging_root")
        if missing:
            raise ValueError(f"warehouse source settings are incomplete: empty {', '.join(missing)}")

    def read(self, spark: SparkSession) -> DataFrame:
        self.validate()
        if self.format == "table":
            return spark.table(self.location)
        return spark.read.format(self.format).options(**dict(self.options)).load(self.location)


@dataclass(frozen=True)
class CatalogSource:
    """The catalog form: a table name, or a Parquet path when ``format`` is ``parquet``."""

    location: str
    format: str = "parquet"

    def validate(self) -> None:
        if not self.location or not self.format:
            raise ValueError("catalog source settings are incomplete: empty location or format")

    def read(self, spark: SparkSession) -> DataFrame:
        self.validate()
        if self.format == "table":
            return spark.table(self.location)
        return spark.read.format(self.format).load(self.location)


def resolve_source(source: str, catalog: CatalogSource | None = None, warehouse: WarehouseSource | None = None):
    """Check the source choice and its settings before any data is read."""
    if source not in SOURCES:
        raise ValueError(f"invalid source {source!r}; expected one of {', '.join(SOURCES)}")
    if source == "catalog":
        if catalog is None:
            raise ValueError("the catalog source needs catalog settings")
        catalog.validate()
        return catalog
    if warehouse is None:
        raise ValueError("the warehouse source needs warehouse settings")
    warehouse.validate()
    return warehouse


def extract_activity(
    spark: SparkSession,
    lo,
    hi,
    source: str = "catalog",
    catalog: CatalogSource | None = None,
    warehouse: WarehouseSource | None = None,
    buckets=None,
    dimensions: Iterable[str] = (),
    population: Mapping[str, str] | None = DEFAULT_POPULATION,
    stage: bool = False,
) -> DataFrame:
    """Normalised activity rows ``lo <= day < hi`` from the chosen source.

    With ``stage=True`` and a warehouse ``staging_root``, the extract is first saved
    under a name built from its range and read back (see ``stage_activity``).
    """
    chosen = resolve_source(source, catalog, warehouse)
    normalize_buckets(buckets)
    raw = chosen.read(spark)
    if source == "catalog":
        return scan_compact_dates(raw, lo, hi, buckets, dimensions, population)
    df = scan_typed_dates(raw, lo, hi, buckets, dimensions, population)
    if stage and chosen.staging_root:
        last = to_date(hi) - dt.timedelta(days=1)
        return stage_activity(df, chosen.staging_root, lo, last)
    return df


def stage_path(staging_root: str, lo, last) -> str:
    """Stage location for the range ``lo..last`` (both included), named by both days."""
    return f"{staging_root.rstrip('/')}/activity_{compact(lo)}_{compact(last)}"


def stage_activity(extract: DataFrame, staging_root: str, lo, last) -> DataFrame:
    """Save an extract under a name built from its range, replacing an earlier copy, and read it back.

    Only the stage of the same range is replaced; stages of other ranges stay.
    """
    path = stage_path(staging_root, lo, last)
    extract.write.mode("overwrite").parquet(path)
    return extract.sparkSession.read.parquet(path)
