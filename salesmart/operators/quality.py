"""Data-quality views of the feeds: rejects, rule violations, misfiled and
repeated rows, re-sent files, the landing inventory and arrival lags.

All of them are single-pass aggregations or joins against small dimensions;
none collects rows to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.metrics import missing_as_null
from salesmart.functions.months import MONTH_ABBREVIATIONS, month_number, period_key
from salesmart.functions.text import blank_as_null
from salesmart.operators.aggregate import sum_sales
from salesmart.operators.sizing import broadcast_if_small

ERP_EXPORT_COLUMNS = ("year", "month_name", "country", "category", "flavor", "region",
                      "flavor_code", "base_name", "sales")


def with_match_counts(erp: DataFrame, dim_product: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Add how many products and regions each ERP row resolves to.

    Dimension keys are counted first, so each ERP row stays one row; the
    lookup itself would multiply rows that match several products.
    """
    product_keys = broadcast_if_small(
        dim_product.groupBy(F.col("flavor").alias("_pf"), F.col("base_name").alias("_pb"))
        .agg(F.count(F.lit(1)).alias("_product_matches")))
    region_keys = broadcast_if_small(
        dim_region.groupBy(blank_as_null("country").alias("_rc"), blank_as_null("region").alias("_rr"))
        .agg(F.count(F.lit(1)).alias("_region_matches")))
    with_products = erp.join(
        product_keys,
        blank_as_null(erp["flavor"]).eqNullSafe(product_keys["_pf"])
        & blank_as_null(erp["base_name"]).eqNullSafe(product_keys["_pb"]), "left")
    both = with_products.join(
        region_keys,
        blank_as_null(with_products["country"]).eqNullSafe(region_keys["_rc"])
        & blank_as_null(with_products["region"]).eqNullSafe(region_keys["_rr"]), "left")
    return both.drop("_pf", "_pb", "_rc", "_rr").fillna(0, ["_product_matches", "_region_matches"])


def with_calendar_flag(rows: DataFrame, calendar: DataFrame, name: str = "_in_calendar") -> DataFrame:
    """Flag rows whose (year, month_name) is exactly a calendar month."""
    months = F.broadcast(calendar.select("year", "month_name").withColumn(name, F.lit(True)))
    return rows.join(months, ["year", "month_name"], "left").fillna(False, [name])


def erp_rejects(erp: DataFrame, dim_product: DataFrame, dim_region: DataFrame,
                calendar: DataFrame) -> DataFrame:
    """ERP rows that cannot reach the fact table, with the first reason that applies."""
    flagged = with_calendar_flag(with_match_counts(erp, dim_product, dim_region), calendar)
    reason = (
        F.when(F.col("year").isNull() | blank_as_null("month_name").isNull(), "no_period")
        .when(F.col("_product_matches") == 0, "no_product")
        .when(F.col("_region_matches") == 0, "no_region")
        .when(~F.col("_in_calendar"), "outside_calendar")
    )
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*ERP_EXPORT_COLUMNS, "source_file", "reason"))


def market_rejects(market: DataFrame, calendar: DataFrame) -> DataFrame:
    """Market rows the fact table loses: missing ids, or a month outside the calendar."""
    flagged = with_calendar_flag(market, calendar)
    reason = (
        F.when(F.col("region_id").isNull(), "no_region")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("year").isNotNull() & F.col("month_name").isNotNull() & ~F.col("_in_calendar"),
              "outside_calendar")
    )
    return flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def unresolved_sales_by_month(erp_rejected: DataFrame, market_rejected: DataFrame) -> DataFrame:
    """Lost rows and sales per (feed, period, reason)."""
    rows = (erp_rejected.where(F.col("reason") != "no_period")
            .select(F.lit("erp").alias("feed"), "year", "month_name", "sales", "reason")
            .unionByName(market_rejected.select(F.lit("market").alias("feed"), "year", "month_name",
                                                "sales", "reason")))
    return (rows.withColumn("period", period_key("year", "month_name"))
            .groupBy("feed", "period", "reason")
            .agg(F.count(F.lit(1)).alias("rows"), sum_sales().alias("sales")))


def _count_checks(rows: DataFrame, feed: str, checks: dict[str, Column]) -> DataFrame:
    sums = rows.agg(*[F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(name)
                      for name, cond in checks.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in checks)
    return sums.select(F.lit(feed).alias("feed"),
                       F.expr(f"stack({len(checks)}, {stacked}) AS (check_name, rows)"))


def _common_checks(first_year: int, last_year: int) -> dict[str, Column]:
    month = F.col("month_name")
    sales = F.col("sales")
    return {
        "null_year": F.col("year").isNull(),
        "null_month": month.isNull(),
        "month_case": ~month.isin(*MONTH_ABBREVIATIONS)
        & F.lower(month).isin(*[m.lower() for m in MONTH_ABBREVIATIONS]),
        "outside_calendar": F.col("year").isNotNull()
        & ((F.col("year") < first_year) | (F.col("year") > last_year)),
        "missing_sales": missing_as_null(sales).isNull(),
        "placeholder_sales": sales == -1.0,
        "negative_sales": (sales < 0) & (sales != -1.0),
    }


def validate_feed_rows(erp: DataFrame, market: DataFrame, dim_product: DataFrame,
                       dim_region: DataFrame, product_extract: DataFrame, region_extract: DataFrame,
                       first_year: int, last_year: int) -> DataFrame:
    """One count per feed and rule; a row may break several rules."""
    erp_flags = with_match_counts(erp, dim_product, dim_region)
    erp_checks = {**_common_checks(first_year, last_year),
                  "unknown_product": F.col("_product_matches") == 0,
                  "unknown_region": F.col("_region_matches") == 0}
    known_products = broadcast_if_small(product_extract.select(F.col("product_id").alias("_known_p"))
                                        .distinct())
    known_regions = broadcast_if_small(region_extract.select(F.col("region_id").alias("_known_r"))
                                       .distinct())
    market_flags = (market.join(known_products, market["product_id"] == known_products["_known_p"], "left")
                    .join(known_regions, F.col("region_id") == known_regions["_known_r"], "left"))
    market_checks = {**_common_checks(first_year, last_year),
                     "unknown_product": F.col("product_id").isNotNull() & F.col("_known_p").isNull(),
                     "unknown_region": F.col("region_id").isNotNull() & F.col("_known_r").isNull()}
    return _count_checks(erp_flags, "erp", erp_checks).unionByName(
        _count_checks(market_flags, "market", market_checks))


def file_period(feed: str) -> Column:
    """The month a file is filed under, from its path.

    Market files sit in a ``yyyyMM`` folder under ``inbound/market/``; ERP
    file names carry the period as six digits after their first ``_``.
    """
    path = F.col("source_file")
    if feed == "market":
        return blank_as_null(F.regexp_extract(path, r"^inbound/market/([^/]+)/", 1))
    name = F.substring_index(path, "/", -1)
    return blank_as_null(F.regexp_extract(name, r"^[^_]*_([0-9]{6})", 1))


def misfiled_rows(erp: DataFrame, market: DataFrame) -> DataFrame:
    """Rows whose own month differs from the month their file is filed under."""
    def misfiled(df: DataFrame, feed: str) -> DataFrame:
        return (df.where(F.col("year").isNotNull() & F.col("month_name").isNotNull())
                .select(F.lit(feed).alias("feed"), "source_file",
                        file_period(feed).alias("file_period"),
                        period_key("year", "month_name").alias("own_period")))
    rows = misfiled(erp, "erp").unionByName(misfiled(market, "market"))
    return (rows.where(F.col("file_period").isNotNull() & (F.col("file_period") != F.col("own_period")))
            .groupBy("feed", "source_file", "file_period", "own_period")
            .agg(F.count(F.lit(1)).alias("rows")))


def period_grid(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every observed year with every observed month, per feed, with row counts.

    One count per feed, year and month number gives everything, so each feed is
    read once. Months are at most twelve per feed, and the grid explodes this
    list onto each year.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), "year",
                  F.when(F.col("month_name").isNotNull(), month_number("month_name")).alias("month_num"))
        for feed, df in feeds.items()])
    counts = rows.groupBy("feed", "year", "month_num").agg(F.count(F.lit(1)).alias("rows"))
    months = F.collect_set("month_num").over(Window.partitionBy("feed"))
    counted = F.when(F.col("month_num").isNotNull(), F.struct("month_num", "rows"))
    years = (counts.withColumn("_months", months).where(F.col("year").isNotNull())
             .groupBy("feed", "year")
             .agg(F.first("_months").alias("_months"), F.map_from_entries(F.collect_list(counted)).alias("_rows")))
    return (years.select("feed", "year", "_rows", F.explode("_months").alias("month_num"))
            .select("feed", "year", F.col("month_num").cast("int"),
                    F.coalesce(F.try_element_at("_rows", "month_num"), F.lit(0)).cast("bigint").alias("rows")))


def value_frequencies(feeds: dict[str, DataFrame], columns: Sequence[str] = ("year", "month_name")) -> DataFrame:
    """Distinct non-null values per feed and column, most frequent first.

    Rows are counted by all columns together first, so each feed is read once.
    """
    counted = reduce(DataFrame.unionByName, [
        df.select(F.lit(feed).alias("feed"), *[F.col(c).cast("string").alias(c) for c in columns])
        for feed, df in feeds.items()]).groupBy("feed", *columns).agg(F.count(F.lit(1)).alias("_n"))
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = (counted.select("feed", "_n", values.alias("_v")).select("feed", "_v.*", "_n")
              .where(F.col("value").isNotNull())
              .groupBy("feed", "column_name", "value").agg(F.sum("_n").alias("rows")))
    w = Window.partitionBy("feed", "column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("pos", F.row_number().over(w).cast("int"))


def content_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("source_file", "landed_at")]


def _hashable(column: str, df: DataFrame) -> Column:
    # Every NaN hashes alike and -0.0 like 0.0, as grouping would treat them.
    if dict(df.dtypes)[column] in ("double", "float"):
        c = F.col(column)
        return F.when(F.isnan(c), F.lit(float("nan"))).otherwise(c + F.lit(0.0))
    return F.col(column)


def _row_hash(df: DataFrame, columns: Sequence[str], salt: str) -> Column:
    """A 64-bit hash of a row's content; different salts give independent hashes.

    Hash functions skip nulls, which would make ('a', null) and (null, 'a')
    alike, so a bitmask of the null columns is hashed too.
    """
    null_mask = reduce(lambda a, b: a + b, [
        F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        for i, c in enumerate(columns)])
    return F.xxhash64(F.lit(salt), null_mask, *[_hashable(c, df) for c in columns])


#: Rows whose fingerprints one task groups in memory.
ROWS_PER_PARTITION = 500_000


def duplicate_rows_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats per feed: rows beyond the first of each distinct content.

    Rows are grouped by a 128-bit fingerprint of their content (two
    independent 64-bit hashes; null hashes as null, every NaN alike), so the
    shuffle carries 16 bytes per row rather than every column; a chance
    collision needs on the order of 2^64 distinct rows. The number of partitions
    follows the number of rows, so that a task's groups stay within its memory.
    """
    parts = []
    for feed, df in feeds.items():
        content = content_columns(df)
        partitions = max(2, math.ceil(df.count() / ROWS_PER_PARTITION))
        groups = (df.select(_row_hash(df, content, "a").alias("_ha"), _row_hash(df, content, "b").alias("_hb"),
                            missing_as_null("sales").alias("_sales"))
                  .repartition(partitions, "_ha", "_hb")
                  .groupBy("_ha", "_hb")
                  .agg(F.count(F.lit(1)).alias("_n"), F.first("_sales").alias("_sales")))
        parts.append(groups.agg(
            F.lit(feed).alias("feed"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.sum((F.col("_n") - 1) * F.coalesce("_sales", F.lit(0.0))),
                       F.lit(0.0)).alias("repeated_sales"),
        ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
            .select("feed", "rows", "distinct_rows", "repeated_rows", "repeated_sales"))
    return reduce(DataFrame.unionByName, parts)


def file_fingerprints(df: DataFrame) -> DataFrame:
    """Per file: row count, landing time and an order-free fingerprint of its rows.

    The fingerprint is a pair of sums of independent 64-bit row hashes, so two
    files with the same multiset of rows always agree, and different files
    agree with negligible probability. No file's rows are collected anywhere.
    """
    content = content_columns(df)
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("landed_at"),
        F.sum(_row_hash(df, content, "a").cast("decimal(20,0)")).alias("_fa"),
        F.sum(_row_hash(df, content, "b").cast("decimal(20,0)")).alias("_fb"),
    )


def resent_files(feeds: dict[str, DataFrame]) -> DataFrame:
    """Files whose rows exactly repeat an earlier file of the same feed.

    Files are grouped by fingerprint; the first-landed file of a group (the
    smaller path on a tie) is the original and every other file of the group
    is reported as a re-send of it.
    """
    parts = []
    for feed, df in feeds.items():
        prints = file_fingerprints(df)
        w = Window.partitionBy("rows", "_fa", "_fb").orderBy("landed_at", "source_file")
        ranked = prints.withColumn("_order", F.row_number().over(w)).withColumn(
            "original_file", F.first("source_file").over(w))
        parts.append(ranked.where(F.col("_order") > 1).select(
            F.lit(feed).alias("feed"), "original_file", F.col("source_file").alias("resent_file"),
            "rows"))
    return reduce(DataFrame.unionByName, parts)


def landing_inventory(landed: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Every landed file with its kind and the number of feed rows it holds."""
    counts = (reduce(DataFrame.unionByName, [f.select("source_file") for f in feeds])
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows")))
    joined = landed.join(counts, landed["file_path"] == counts["source_file"], "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    name = F.substring_index(F.col("file_path"), "/", -1)
    kind = (F.when(name.startswith("_"), "marker").when(rows > 0, "data")
            .when(F.col("feed").isNotNull(), "empty").otherwise("other"))
    return joined.select("file_id", "file_path", "feed", "landed_at", rows.alias("rows"),
                         kind.alias("kind"))


def late_arrival_lag(feeds: dict[str, DataFrame]) -> DataFrame:
    """How many calendar months after their sales month the rows landed."""
    parts = []
    for feed, df in feeds.items():
        parts.append(df.where(F.col("year").isNotNull() & F.col("month_name").isNotNull()).select(
            F.lit(feed).alias("feed"), "source_file",
            ((F.year("landed_at") * 12 + F.month("landed_at"))
             - (F.col("year") * 12 + month_number("month_name"))).cast("int").alias("lag_months")))
    return (reduce(DataFrame.unionByName, parts).groupBy("feed", "lag_months")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")))


def file_periods(rows: DataFrame) -> DataFrame:
    """Per file: landing time and the smallest and largest period of its rows.

    ``rows`` carries ``source_file``, ``landed_at``, ``year`` and ``month_name``;
    rows without a period are ignored.
    """
    return (rows.where(F.col("year").isNotNull() & F.col("month_name").isNotNull())
            .withColumn("period", period_key("year", "month_name"))
            .groupBy("source_file")
            .agg(F.min("landed_at").alias("landed_at"), F.min("period").alias("min_period"),
                 F.max("period").alias("max_period")))


def first_landing_by_period(files: DataFrame) -> DataFrame:
    """For each period, the first time a file reaching up to it landed.

    One row per month, however many files there are; it is all the history a
    later file needs to be compared with.
    """
    return (files.groupBy(F.col("max_period").alias("seen_period"))
            .agg(F.min("landed_at").alias("first_landed")))


def late_files(files: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Files whose smallest period is below the newest period of any file that
    landed strictly earlier, with that newest period."""
    seen = broadcast_if_small(first_seen)
    newest = (files.join(seen, seen["first_landed"] < files["landed_at"])
              .groupBy("source_file").agg(F.max("seen_period").alias("max_seen_period")))
    return (files.join(newest, "source_file")
            .where(F.col("min_period") < F.col("max_seen_period"))
            .select("source_file", "landed_at", "min_period", "max_seen_period"))


def late_file_alerts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Files that bring a month older than the newest month of earlier files."""
    parts = []
    for feed, df in feeds.items():
        files = file_periods(df)
        parts.append(late_files(files, first_landing_by_period(files))
                     .select(F.lit(feed).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


def lookup_key_collisions(dim_product: DataFrame) -> DataFrame:
    """Product lookup keys held by more than one product id."""
    return (dim_product.groupBy("flavor", "base_name")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.array_sort(F.collect_list("product_id")).alias("product_ids"))
            .where(F.col("products") > 1))


def sales_conservation(union_rows: DataFrame, fact: DataFrame, erp_matches: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Per calendar month: sales in, sales rejected, sales in the fact table and
    ERP rows that the lookups multiplied."""
    months = F.broadcast(calendar.select("year", "month_name", "month_id"))
    unresolved = F.col("region_id").isNull() | F.col("product_id").isNull()
    inputs = (union_rows.join(months, ["year", "month_name"])
              .groupBy("month_id")
              .agg(sum_sales().alias("input_sales"),
                   F.coalesce(F.sum(F.when(unresolved, missing_as_null("sales"))), F.lit(0.0))
                   .alias("rejected_sales")))
    fact_totals = fact.groupBy("month_id").agg(F.sum("sales").alias("fact_sales"))
    multiplied = (erp_matches.join(months, ["year", "month_name"])
                  .where(F.greatest(F.col("_product_matches"), F.lit(1))
                         * F.greatest(F.col("_region_matches"), F.lit(1)) > 1)
                  .groupBy("month_id").agg(F.count(F.lit(1)).alias("multiplied_rows")))
    return (inputs.join(fact_totals, "month_id", "left").join(multiplied, "month_id", "left")
            .select("month_id", "input_sales", "rejected_sales",
                    F.coalesce("fact_sales", F.lit(0.0)).alias("fact_sales"),
                    F.coalesce("multiplied_rows", F.lit(0)).cast("bigint").alias("multiplied_rows")))


def feed_overlap(resolved_erp: DataFrame, market: DataFrame, calendar: DataFrame) -> DataFrame:
    """(month, region, product) groups that both feeds report, with each feed's totals."""
    months = F.broadcast(calendar.select("year", "month_name", "month_id"))
    keys = ["month_id", "region_id", "product_id"]

    def totals(df: DataFrame, prefix: str) -> DataFrame:
        return (df.where(F.col("region_id").isNotNull() & F.col("product_id").isNotNull())
                .join(months, ["year", "month_name"])
                .groupBy(*keys)
                .agg(sum_sales().alias(f"{prefix}_sales"), F.count(F.lit(1)).alias(f"{prefix}_rows")))

    return (totals(resolved_erp, "erp").join(totals(market, "market"), keys)
            .select(*keys, "erp_sales", "market_sales", "erp_rows", "market_rows"))


def feed_completeness(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and sales month: files, rows and the first and last landing time.

    Shows when each month's data arrived and whether it is still arriving, to
    decide when a month can be loaded and when it must be reloaded. One
    partially aggregated pass per feed; a file can hold rows of several months.
    """
    parts = []
    for feed, df in feeds.items():
        parts.append(df.where(F.col("year").isNotNull() & F.col("month_name").isNotNull())
                     .select(F.lit(feed).alias("feed"), period_key("year", "month_name").alias("period"),
                             "source_file", "landed_at"))
    return (reduce(DataFrame.unionByName, parts).groupBy("feed", "period")
            .agg(F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"),
                 F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")))
