"""Incremental loads driven by files landing in the raw export areas.

Each job is a Structured Streaming query over the landing folders, run with
``trigger(availableNow=True)``: it takes every file not yet processed,
records its progress in a checkpoint and stops, so it can be scheduled like a
batch job and resumed after any stop. Files are the unit of arrival; all rows
of a file arrive in the same micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators import quality, resolve
from salesmart.operators.aggregate import attach_month_id, monthly_totals
from salesmart.operators.metrics import with_metrics
from salesmart.operators.sizing import broadcast_if_small
from salesmart.plans import jobs
from salesmart.plans.settings import DEFAULT_SETTINGS, Settings
from salesmart.sources.lake import (
    CSV_NAME_GLOB,
    case_insensitive_glob,
    empty_text_option,
    relative_path,
    restore_empty_text,
)
from salesmart.sources.schemas import ERP_EXPORT_SCHEMA, FACT_COLUMNS, MARKET_EXPORT_SCHEMA
from salesmart.sources.warehouse import table_exists, write_fact

GROUP_KEYS = ("year", "month_name", "region_id", "product_id")


@dataclass(frozen=True)
class Landing:
    """Where raw exports land: ERP files (headerless, chosen by name prefix)
    and market files (with a header, any ``.csv``), at any depth.

    With ``keep_empty_text`` a quoted empty field is read as empty text and
    only a bare empty field as null; otherwise both read as null.
    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    drained in several batches of bounded size (availableNow still takes
    every file); files are taken oldest first."""

    erp_root: str
    market_root: str
    erp_prefix: str = "erpsales"
    keep_empty_text: bool = True
    max_files_per_trigger: int = 1000

    def options(self) -> dict[str, str]:
        return {"maxFilesPerTrigger": str(self.max_files_per_trigger), "latestFirst": "false",
                **empty_text_option(self.keep_empty_text)}


def erp_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    stream = (spark.readStream.schema(ERP_EXPORT_SCHEMA)
              .options(**landing.options())
              .option("header", "false").option("escape", '"').option("mode", "FAILFAST")
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", case_insensitive_glob(landing.erp_prefix))
              .csv(landing.erp_root))
    if landing.keep_empty_text:
        stream = restore_empty_text(stream, ERP_EXPORT_SCHEMA)
    return stream.withColumn("source_file", relative_path(F.col("_metadata.file_path"), landing.erp_root))


def market_stream(spark: SparkSession, landing: Landing) -> DataFrame:
    stream = (spark.readStream.schema(MARKET_EXPORT_SCHEMA)
              .options(**landing.options())
              .option("header", "true").option("enforceSchema", "false").option("escape", '"').option("mode", "FAILFAST")
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", CSV_NAME_GLOB)
              .csv(landing.market_root))
    if landing.keep_empty_text:
        stream = restore_empty_text(stream, MARKET_EXPORT_SCHEMA)
    return stream.withColumn("source_file", relative_path(F.col("_metadata.file_path"),
                                                         landing.market_root))


def _feed_rows_stream(spark: SparkSession, landing: Landing, dims: jobs.Dimensions) -> DataFrame:
    erp = resolve.resolve_erp(erp_stream(spark, landing), dims.product, dims.region)
    market = market_stream(spark, landing)
    return resolve.feed_rows(erp, market)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store_totals(changed: DataFrame, table: str, batch_id: int) -> list[int]:
    """Write the changed groups to the batch's own folder; return the years touched.

    Rows carry absolute totals, and a group's newest batch holds its current
    one. A batch that is repeated after a stop rewrites only its own folder. A new
    checkpoint counts its batches from 0 again, so its totals would lose against
    older ones; beside such a table it is an error.
    """
    if batch_id == 0 and table_exists(changed.sparkSession, table):
        newest = changed.sparkSession.read.parquet(table).agg(F.max("batch_id")).first()[0]
        if newest:
            raise ValueError(f"{table} holds totals up to batch {newest} of another checkpoint; continue that one or start a new table")
    touched = Observation()
    (changed.select(*GROUP_KEYS, "sales").observe(touched, F.collect_set("year").alias("years"))
     .write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}"))
    return sorted(touched.get["years"])


def _running_totals(spark: SparkSession, landing: Landing, dims: jobs.Dimensions) -> DataFrame:
    return monthly_totals(_feed_rows_stream(spark, landing, dims))


def keep_monthly_totals(spark: SparkSession, landing: Landing, dims: jobs.Dimensions, table: str,
                        checkpoint: str) -> None:
    """Maintain monthly totals per (year, month, region, product) as files land.

    The running sums live in the streaming aggregation's state; in update
    mode each micro-batch emits only the groups its files touched, and these
    are stored beside earlier ones. ``table`` and ``checkpoint`` belong together.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        _store_totals(batch, table, batch_id)

    _run(_running_totals(spark, landing, dims).writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def keep_fact_current(spark: SparkSession, landing: Landing, store: str, checkpoint: str,
                      settings: Settings = DEFAULT_SETTINGS) -> None:
    """Process every newly landed file into the fact table, then stop.

    Raw rows are summed once, incrementally, into monthly totals kept in the
    stream's state and in ``store``'s ``monthly_totals`` table. For each
    calendar year a micro-batch touches, YTD and MoM are recomputed from those
    totals (the fact grain, never the raw rows) and the year's months are
    replaced in the fact table. A late file therefore changes its own month
    and the later months of its year, never the next year. The stored
    dimensions in ``store`` are used for lookups and the calendar.
    """
    dims = jobs.stored_dimensions(spark, store)
    totals_table = f"{store.rstrip('/')}/monthly_totals"

    def process(batch: DataFrame, batch_id: int) -> None:
        years = [y for y in _store_totals(batch, totals_table, batch_id) if settings.in_calendar(y)]
        if not years:
            return
        totals = read_monthly_totals(spark, totals_table).where(F.col("year").isin(years))
        fact = with_metrics(attach_month_id(totals, dims.month)).select(*FACT_COLUMNS)
        months = [settings.month_id(y, m) for y in years for m in range(1, 13)]
        write_fact(fact, store, clear_months=months)

    _run(_running_totals(spark, landing, dims).writeStream.outputMode("update").foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def quarantine_rejects(spark: SparkSession, landing: Landing, dims: jobs.Dimensions, table: str,
                       checkpoint: str) -> None:
    """Append the ERP rows of newly landed files that cannot be resolved.

    The parquet file sink commits each micro-batch exactly once through its
    own log, so a restart never writes a file's rejects twice.
    """
    rejects = quality.erp_rejects(erp_stream(spark, landing), dims.product, dims.region, dims.month)
    _run(rejects.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())


def alert_late_files(spark: SparkSession, landing: Landing, landed: DataFrame, table: str,
                     checkpoint: str) -> None:
    """Record landing time and months of every newly landed file.

    Landing times come from the landing inventory ``landed`` (file_path,
    landed_at), for files missing there from the file's modification time. Each
    micro-batch stores one row per file in its own folder, so a repeated batch
    rewrites only that. :func:`read_late_file_alerts` compares the files; how
    they were split into batches makes no difference.
    """
    times = broadcast_if_small(landed.select(F.col("file_path").alias("source_file"), "landed_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(times, "source_file", "left").withColumn("landed_at", F.coalesce("landed_at", "modified_at"))
        feeds = [quality.file_periods(rows.where(F.col("feed") == feed)).select(F.lit(feed).alias("feed"), "*")
                 for feed in ("erp", "market")]
        feeds[0].unionByName(feeds[1]).write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")

    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at")
    erp, market = (stream.select("year", "month_name", "source_file", modified, F.lit(feed).alias("feed"))
                   for stream, feed in ((erp_stream(spark, landing), "erp"), (market_stream(spark, landing), "market")))
    _run(erp.unionByName(market).writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


LANDED_PERIODS_SCHEMA = ("feed string, source_file string, landed_at timestamp_ntz, min_period string, "
                         "max_period string, batch_id long")


def read_late_file_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Files that bring a month older than the newest month of files that landed before them."""
    if not table_exists(spark, table):
        files = spark.createDataFrame([], LANDED_PERIODS_SCHEMA)
    else:
        files = spark.read.schema(LANDED_PERIODS_SCHEMA).parquet(table)
    alerts = []
    for feed in ("erp", "market"):
        own = files.where(F.col("feed") == feed).drop("feed", "batch_id")
        alerts.append(quality.late_files(own, quality.first_landing_by_period(own)).select(F.lit(feed).alias("feed"), "*"))
    return alerts[0].unionByName(alerts[1])


def read_monthly_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current total of every group: that of the newest batch which changed it."""
    return (spark.read.parquet(table).groupBy(*GROUP_KEYS)
            .agg(F.max_by("sales", "batch_id").alias("sales")))
