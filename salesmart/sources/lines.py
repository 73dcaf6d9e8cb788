"""Raw ERP export lines, read so that a malformed one never stops a load.

Each line becomes one row: a good one with its nine columns, a malformed one with
its text and the reason. Batch and stream share the parser, and one pass writes
both kinds to tables of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import blank_as_null
from salesmart.sources.lake import case_insensitive_glob, relative_path
from salesmart.sources.schemas import ERP_EXPORT_SCHEMA

#: What a number looks like; casts alone would also take `12d` for one.
WHOLE = r"^[+-]?\d+$"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(NaN|Infinity)$"


def erp_lines(spark: SparkSession, root: str, prefix: str = "erpsales", stream: bool = False) -> DataFrame:
    """``line`` and ``source_file`` of all export files under ``root`` whose name starts with ``prefix`` in any case.

    Files have no header. A quoted text must not hold line ends.
    """
    reader = (spark.readStream if stream else spark.read).option("recursiveFileLookup", "true").option("pathGlobFilter", case_insensitive_glob(prefix))
    return reader.text(root).select(F.col("value").alias("line"), relative_path(F.col("_metadata.file_path"), root).alias("source_file"))


def parse_erp_lines(lines: DataFrame) -> DataFrame:
    """The nine export columns, ``source_file``, ``reason`` and ``line`` of each line.

    ``reason`` is ``fields`` without exactly nine fields, ``number`` if year or
    sales hold something else than a number, and null for good lines, whose empty
    texts are null. Of malformed lines only the raw ``line`` is passed on.
    """
    columns = [f.name for f in ERP_EXPORT_SCHEMA.fields]
    texts = ", ".join(f"{c} string" for c in [*columns, "_other"])
    parsed = lines.withColumn("_row", F.from_csv("line", texts, {"escape": '"', "columnNameOfCorruptRecord": "_other", "mode": "PERMISSIVE"}))
    field = lambda c: blank_as_null(F.col("_row")[c])
    wrong = lambda c, pattern, kind: field(c).isNotNull() & (~field(c).rlike(pattern) | field(c).try_cast(kind).isNull())
    reason = (F.when(F.col("_row").isNull() | F.col("_row")["_other"].isNotNull() | (F.col("line") == ""), "fields")
              .when(wrong("year", WHOLE, "int") | wrong("sales", DECIMAL, "double"), "number"))
    good = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        *[F.when(good, field(f.name).try_cast(f.dataType)).alias(f.name) for f in ERP_EXPORT_SCHEMA.fields],
        "source_file", "reason", F.when(~good, F.col("line")).alias("line"))


def store_lines(parsed: DataFrame, store: str, checkpoint: str | None = None) -> None:
    """Write good rows and malformed lines to tables of their own, in one pass.

    A batch replaces both tables. A stream adds the files not yet processed by
    ``checkpoint``, then stops.
    """
    rows = parsed.withColumn("malformed", F.col("reason").isNotNull())
    if parsed.isStreaming:
        query = (rows.writeStream.partitionBy("malformed").format("parquet").option("path", store)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    else:
        rows.write.mode("overwrite").partitionBy("malformed").parquet(store)


def stored_lines(spark: SparkSession, store: str, malformed: bool) -> DataFrame:
    """One of the two tables: all good rows or all malformed lines."""
    full = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in ERP_EXPORT_SCHEMA.fields), "source_file string, reason string, line string, malformed boolean"])
    rows = spark.read.schema(full).parquet(store).where(F.col("malformed") == malformed)
    return rows.drop("malformed", "reason", "line") if not malformed else rows.select("source_file", "reason", "line")
