"""The pipeline's jobs: build dimensions, backfill or load the fact table,
land raw exports, repair years after late files.

Every job is one lazy plan per write. Dimensions are written first and read
back, which both persists them and cuts their lineage out of the fact plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.functions.months import period_key
from salesmart.operators.aggregate import attach_month_id, monthly_totals
from salesmart.operators.dimensions import dim_product, dim_region, month_calendar
from salesmart.operators.metrics import advance_metrics, project_fact, with_metrics
from salesmart.operators.quality import erp_rejects
from salesmart.operators.resolve import ERP_NAME_KEYS, PERIOD_KEYS, feed_rows, resolve_erp
from salesmart.plans.settings import DEFAULT_SETTINGS, Settings
from salesmart.sources.lake import read_csv_tree, read_lake, relative_path, write_by_period
from salesmart.sources.schemas import ERP_EXPORT_SCHEMA, MARKET_EXPORT_SCHEMA, PRODUCT_EXTRACT_SCHEMA, REGION_EXTRACT_SCHEMA
from salesmart.sources.warehouse import (
    read_fact,
    read_fact_month,
    read_table,
    replace_table,
    write_fact,
)

DIM_PRODUCT, DIM_REGION, DIM_MONTH = "dim_product", "dim_region", "dim_month"


@dataclass(frozen=True)
class Dimensions:
    product: DataFrame
    region: DataFrame
    month: DataFrame


def dimensions(spark: SparkSession, product_extract: DataFrame, region_extract: DataFrame,
               settings: Settings = DEFAULT_SETTINGS) -> Dimensions:
    """The three dimensions as lazy plans, without storing them."""
    return Dimensions(
        dim_product(product_extract, settings.in_house),
        dim_region(region_extract),
        month_calendar(spark, settings.first_year, settings.last_year),
    )


def build_dimensions(spark: SparkSession, product_extract: DataFrame, region_extract: DataFrame,
                     store: str, settings: Settings = DEFAULT_SETTINGS) -> Dimensions:
    """Replace the stored product, region and month dimensions; return them read back."""
    dims = dimensions(spark, product_extract, region_extract, settings)
    replace_table(dims.product, store, DIM_PRODUCT)
    replace_table(dims.region, store, DIM_REGION)
    replace_table(dims.month, store, DIM_MONTH)
    return stored_dimensions(spark, store)


def stored_dimensions(spark: SparkSession, store: str) -> Dimensions:
    return Dimensions(read_table(spark, store, DIM_PRODUCT), read_table(spark, store, DIM_REGION),
                      read_table(spark, store, DIM_MONTH))


def monthly_sales(erp: DataFrame, market: DataFrame, dims: Dimensions) -> DataFrame:
    """Calendar months' totals per (region, product): the fact grain before metrics.

    ERP rows are summed by their names first, so the lookups meet each name once
    a month, however many export lines it has.
    """
    named = monthly_totals(erp, PERIOD_KEYS, within=ERP_NAME_KEYS)
    rows = feed_rows(resolve_erp(named, dims.product, dims.region), market)
    return attach_month_id(monthly_totals(rows), dims.month)


def sales_fact(erp: DataFrame, market: DataFrame, dims: Dimensions,
               first_month_id: int | None = None, last_month_id: int | None = None) -> DataFrame:
    """Fact rows with YTD and MoM for every calendar month in the feeds.

    Metrics are computed over whole years; the optional month range is
    applied afterwards so that YTD still starts in January. With a range, only
    the feed rows of its years are read.
    """
    if first_month_id is not None or last_month_id is not None:
        wanted = dims.month
        if first_month_id is not None:
            wanted = wanted.where(F.col("month_id") >= first_month_id)
        if last_month_id is not None:
            wanted = wanted.where(F.col("month_id") <= last_month_id)
        years = wanted.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
        in_years = F.lit(False) if years["first"] is None else F.col("year").between(years["first"], years["last"])
        erp, market = erp.where(in_years), market.where(in_years)
    fact = project_fact(with_metrics(monthly_sales(erp, market, dims)))
    if first_month_id is not None:
        fact = fact.where(F.col("month_id") >= first_month_id)
    if last_month_id is not None:
        fact = fact.where(F.col("month_id") <= last_month_id)
    return fact


QUARANTINE = "erp_rejects"
MONTHLY_QUARANTINE = "erp_rejects_by_period"


def backfill(spark: SparkSession, erp: DataFrame, market: DataFrame, product_extract: DataFrame,
             region_extract: DataFrame, store: str, settings: Settings = DEFAULT_SETTINGS,
             quarantine: bool = False) -> DataFrame:
    """Build the dimensions, then write the whole fact table; return it read back.

    With ``quarantine`` the ERP rows that cannot reach the fact table are
    written, with their reason, to the ``erp_rejects`` table beside it; ``erp``
    must then carry ``source_file``.
    """
    dims = build_dimensions(spark, product_extract, region_extract, store, settings)
    write_fact(sales_fact(erp, market, dims), store)
    if quarantine:
        replace_table(erp_rejects(erp, dims.product, dims.region, dims.month), store, QUARANTINE)
    return read_fact(spark, store)


def previous_period_of(period: str) -> str:
    """The ``yyyyMM`` text before ``period`` (driver-side, for one job parameter)."""
    if len(period) != 6 or not period.isdigit() or not 1 <= int(period[4:]) <= 12:
        raise ValueError(f"invalid yyyyMM period: {period!r}")
    year, month = int(period[:4]), int(period[4:])
    return f"{year - 1}12" if month == 1 else f"{year:04d}{month - 1:02d}"


class NoInputFiles(FileNotFoundError):
    """Neither feed has a lake file for the month being loaded."""


def _read_period_folder(spark: SparkSession, feed_lake: str, schema: StructType, period: str,
                        with_source_file: bool = False, null_tokens: Iterable[str] = ()) -> DataFrame | None:
    """The files directly inside the month's folder, ``period=yyyyMM`` or ``yyyyMM``; None without any."""
    found = []
    for folder in (f"period={period}", period):
        try:
            df = read_csv_tree(spark, f"{feed_lake.rstrip('/')}/{folder}", schema, recursive=False,
                               with_source_file=with_source_file, null_tokens=null_tokens, landed=True)
            if df.inputFiles():
                found.append(df)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    return reduce(DataFrame.unionByName, found) if found else None


def load_month(spark: SparkSession, run_period: str, lake: str, store: str,
               settings: Settings = DEFAULT_SETTINGS, mode: str = "replace_months",
               allow_missing: bool = False, quarantine: bool = False,
               null_tokens: Iterable[str] = ()) -> DataFrame:
    """Load the month before ``run_period`` into the fact table.

    Reads only that month's lake folders, rejects rows whose own month is a
    different one, rolls YTD and MoM forward from the stored previous month
    (January restarts both without reading it) and replaces the month in the
    fact table. With ``quarantine`` the month's ERP rows that cannot reach the
    fact table are written, with their reason, to ``erp_rejects_by_period``
    beside it, replacing that month's earlier rejects. ``null_tokens`` are texts
    such as ``NA`` that stand for missing values. Without a file for the month in
    either feed the load fails and the stored month stays. Returns the month's
    stored fact rows.
    """
    target = previous_period_of(run_period)
    year, month = int(target[:4]), int(target[4:])
    month_id = settings.month_id(year, month)
    erp = _read_period_folder(spark, f"{lake}/erp", ERP_EXPORT_SCHEMA, target, quarantine, null_tokens)
    market = _read_period_folder(spark, f"{lake}/market", MARKET_EXPORT_SCHEMA, target, null_tokens=null_tokens)
    if erp is None and market is None and not allow_missing:
        raise NoInputFiles(f"no lake files for period {target} in either feed")
    if erp is None:
        erp = spark.createDataFrame([], ERP_EXPORT_SCHEMA)
    if market is None:
        market = spark.createDataFrame([], MARKET_EXPORT_SCHEMA)

    def own_month(df: DataFrame) -> DataFrame:
        return df.where(period_key("year", "month_name") == F.lit(target))

    dims = stored_dimensions(spark, store)
    current = monthly_sales(own_month(erp), own_month(market), dims)
    if month == 1:
        stored = spark.createDataFrame([], read_fact(spark, store).schema)
    else:
        stored = read_fact_month(spark, store, month_id - 1)
    fact = project_fact(advance_metrics(current, stored))
    write_fact(fact, store, mode=mode, clear_months=[month_id] if mode != "append" else ())
    if quarantine:
        if "source_file" not in erp.columns:
            erp = erp.withColumn("source_file", F.lit(None).cast("string"))
        rejects = erp_rejects(own_month(erp), dims.product, dims.region, dims.month)
        (rejects.withColumn("period", F.lit(target)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period")
         .parquet(f"{store.rstrip('/')}/{MONTHLY_QUARANTINE}"))
    return read_fact_month(spark, store, month_id)


def load_months(spark: SparkSession, run_periods: Sequence[str], lake: str, store: str,
                settings: Settings = DEFAULT_SETTINGS, retries: int = 1,
                quarantine: bool = False) -> DataFrame:
    """Run :func:`load_month` for each run period in order, as the monthly
    schedule does. Each month is stored before the next starts; a failed month
    is retried ``retries`` times. Returns the whole fact table."""
    for period in run_periods:
        for attempt in range(retries + 1):
            try:
                if quarantine:
                    load_month(spark, period, lake, store, settings, quarantine=True)
                else:
                    load_month(spark, period, lake, store, settings)
                break
            except NoInputFiles:
                raise
            except Exception:
                if attempt == retries:
                    raise
    return read_fact(spark, store)


def land_feed(spark: SparkSession, source: str, lake: str, schema: StructType, *,
              header: bool, prefix: str | None = None, null_tokens: Iterable[str] = ()) -> DataFrame:
    """Land a raw export tree into ``lake`` with one CSV folder per month.

    Files are chosen by name prefix (any extension) or else by a ``.csv``
    ending; rows with a null year or month are dropped and every other row is
    filed under its own month, whatever folder it came from. Only the months
    present are overwritten. Returns the landed rows read back.
    """
    raw = read_csv_tree(spark, source, schema, header=header, prefix=prefix, null_tokens=null_tokens, with_source_file=False)
    rows = (raw.where(F.col("year").isNotNull() & F.col("month_name").isNotNull())
            .withColumn("period", period_key("year", "month_name")))
    write_by_period(rows, lake)
    return read_lake(spark, lake, schema)


#: Texts that stand for a missing value in delivered CSV files, beside an empty field.
MISSING_TEXTS = ("NA", "N/A", "NULL", "null", "NaN", "nan")


def warehouse_from_csv(spark: SparkSession, products: str, regions: str, exports: str, lake: str, store: str,
                       settings: Settings = DEFAULT_SETTINGS, missing: Iterable[str] = MISSING_TEXTS) -> DataFrame:
    """Build the dimensions and load every calendar month from CSV files alone; return the fact table.

    ``products`` and ``regions`` hold headerless extracts and ``exports`` raw ERP
    files, which are landed by month under ``lake``. Panel files wait in
    ``lake/market``, with a header, in one folder per month. All months load in one
    plan, with the result of loading them one after another by :func:`load_month`.
    """
    extract = lambda path, schema: read_csv_tree(spark, path, schema, header=False, null_tokens=missing, with_source_file=False)
    dims = build_dimensions(spark, extract(products, PRODUCT_EXTRACT_SCHEMA), extract(regions, REGION_EXTRACT_SCHEMA), store, settings)
    land_feed(spark, exports, f"{lake.rstrip('/')}/erp", ERP_EXPORT_SCHEMA, header=False, prefix="erpsales", null_tokens=missing)

    def own_months(feed: str, schema: StructType) -> DataFrame:
        """Rows of files directly inside the folder of the row's own month."""
        root = f"{lake.rstrip('/')}/{feed}"
        rows = read_csv_tree(spark, root, schema, null_tokens=missing, with_source_file=False, landed=True)
        # Paths are taken apart once for each file, not for each row. Rows may name a local file with fewer slashes.
        paths = {form for path in rows.inputFiles() for form in (path, path.replace(":///", ":/", 1))}
        month = F.regexp_extract(relative_path(F.col("_file"), root), "^(?:period=)?([0-9]{6})/[^/]+$", 1)
        months = F.broadcast(spark.createDataFrame([(path,) for path in sorted(paths)], "_file string").select("_file", month.alias("_month")))
        listed = F.coalesce("_month", F.raise_error(F.concat(F.lit("not among the listed files: "), "_file")))
        rows = rows.withColumn("_file", F.col("_metadata.file_path")).join(months, "_file", "left")
        return rows.where(listed == period_key("year", "month_name")).drop("_file", "_month")

    write_fact(sales_fact(own_months("erp", ERP_EXPORT_SCHEMA), own_months("market", MARKET_EXPORT_SCHEMA), dims), store)
    return read_fact(spark, store)


def years_touched(rows: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> list[int]:
    """Calendar years in which some row's (year, month name) is a calendar month.

    Collects at most one value per calendar year.
    """
    calendar = month_calendar(rows.sparkSession, settings.first_year, settings.last_year)
    touched = rows.select("year", "month_name").join(
        F.broadcast(calendar.select("year", "month_name")), ["year", "month_name"], "left_semi")
    return sorted(r.year for r in touched.select("year").distinct().collect())


def repair_years(spark: SparkSession, erp: DataFrame, market: DataFrame, store: str,
                 years: Iterable[int], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Recompute whole years of the fact table from all feed rows.

    YTD carries through a year and restarts in January, so a changed month
    invalidates exactly the rest of its year. Every month of each year is
    replaced, including months that became empty; other years are untouched.
    Returns the whole fact table.
    """
    years = sorted(set(int(y) for y in years))
    if not years:
        return read_fact(spark, store)
    dims = stored_dimensions(spark, store)
    def in_years(df: DataFrame) -> DataFrame:
        return df.where(F.col("year").isin(years))

    fact = sales_fact(in_years(erp), in_years(market), dims)
    months = [settings.month_id(y, m) for y in years if settings.in_calendar(y) for m in range(1, 13)]
    write_fact(fact, store, clear_months=months)
    return read_fact(spark, store)
