"""The CSV lake: scans of raw export trees and the month-partitioned landing.

Raw exports arrive as CSV files scattered over a folder tree, with marker
files, notes and re-sent copies beside them. The scans below select files by
name while listing, so unwanted files are never opened, and take their column
types from a declared schema instead of inferring them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Names ending in .csv in any letter case.
CSV_NAME_GLOB = "*.[cC][sS][vV]"
# The same and the compressed files of a landed lake.
LAKE_NAME_GLOB = "*.{[cC][sS][vV],csv.gz}"

# Writer settings under which text survives a write and read-back: keep
# surrounding spaces, escape quotes by doubling, write empty text like null.
# Sales lines repeat the same names, so compressed they take a fraction of the disk.
_CSV_WRITE_OPTIONS = {
    "compression": "gzip",
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {"escape": '"', "mode": "FAILFAST"}

# What a quoted empty field ("") reads as before it is turned back into empty
# text; a bare empty field is null. NUL never occurs in the exports' text.
EMPTY_TEXT_MARK = "\u0000"


def empty_text_option(keep_empty_text: bool) -> dict[str, str]:
    """Reader options under which a quoted empty field stays distinguishable."""
    return {"emptyValue": EMPTY_TEXT_MARK} if keep_empty_text else {}


def restore_empty_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Turn the quoted-empty marker back into empty text in every text column."""
    return df.withColumns({
        f.name: F.when(F.col(f.name) == F.lit(EMPTY_TEXT_MARK), F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields if isinstance(f.dataType, StringType)
    })


def case_insensitive_glob(prefix: str) -> str:
    """A glob matching names that start with ``prefix`` in any letter case."""
    parts = []
    for ch in prefix:
        if ch.isalpha():
            parts.append(f"[{ch.lower()}{ch.upper()}]")
        elif ch in "*?[]{}\\":
            parts.append("\\" + ch)
        else:
            parts.append(ch)
    return "".join(parts) + "*"


def read_csv_tree(
    spark: SparkSession,
    root: str,
    schema: StructType,
    *,
    header: bool = True,
    period: str | None = None,
    prefix: str | None = None,
    null_tokens: Iterable[str] = (),
    with_source_file: bool = True,
    recursive: bool = True,
    landed: bool = False,
) -> DataFrame:
    """Read CSV files at any depth under ``root`` with a declared schema.

    * By default every file whose name ends in ``.csv`` in any case is read.
      With ``prefix``, every file whose name starts with it (ignoring case) is
      read instead, whatever its extension. Both are listing-time globs.
    * With a header, each file's header must name the schema's columns in
      order; a file that does not fails the scan rather than being misread.
    * With ``period``, only files lying directly inside a folder whose path
      ends with that text are read; the filter on the file path is applied
      while listing, so other months' files are never opened.
    * ``null_tokens`` lists extra texts (such as ``NA``) read as null in every
      column; an empty field is always null.
    * Without ``recursive`` only files directly inside ``root`` are read.
    * With ``landed`` the compressed files of :func:`write_by_period` are read too.
    * ``source_file`` is the file's path relative to ``root``.
    """
    tokens = list(null_tokens)
    # Tokens can stand in number columns too, so those are read as text first.
    read_as = StructType([StructField(f.name, StringType()) for f in schema.fields]) if tokens else schema
    reader = (
        spark.read.schema(read_as)
        .options(**_CSV_READ_OPTIONS)
        .option("header", str(header).lower())
        .option("enforceSchema", "false" if header else "true")
        .option("recursiveFileLookup", str(recursive).lower())
        .option("pathGlobFilter", case_insensitive_glob(prefix) if prefix else LAKE_NAME_GLOB if landed else CSV_NAME_GLOB)
    )
    df = reader.csv(root)
    path = F.col("_metadata.file_path")
    if period is not None:
        df = df.where(path.rlike(f"{_regex_quote(period)}/[^/]+$"))
    if tokens:
        df = df.select(*[
            F.when(~F.col(f.name).isin(tokens), F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ] + ([path.alias("_path")] if with_source_file else []))
        path = F.col("_path")
    if with_source_file:
        df = df.withColumn("source_file", relative_path(path, root))
        if tokens:
            df = df.drop("_path")
    return df


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def relative_path(file_path, root: str):
    """The part of a file's URI after ``root``, decoded.

    Scheme and host are left out on both sides, so a root without them matches
    the full addresses that Spark reports. A file outside an absolute root is
    an error; a relative root matches wherever it stands in the path.
    """
    place = re.sub("/+", "/", re.sub("^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/")
    bare = F.regexp_replace(file_path, "^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(bare, F.lit("+"), F.lit("%2B")))
    if not place.startswith("/"):
        return F.substring_index(path, "/" + place.removeprefix("./"), -1)
    return F.when(path.startswith(place), F.substr(path, F.lit(len(place) + 1))).otherwise(
        F.raise_error(F.concat(path, F.lit(f" does not lie under {place}"))))


def write_by_period(df: DataFrame, root: str, period_column: str = "period") -> None:
    """Write compressed CSV with a header into one folder per period, replacing only those periods.

    Rows are rebalanced on the period first, so each month lands in few files
    while adaptive execution still splits a month that is much larger than the
    others.
    """
    (
        df.hint("rebalance", period_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV_WRITE_OPTIONS)
        .partitionBy(period_column)
        .csv(root)
    )


def read_lake(spark: SparkSession, root: str, schema: StructType, period: str | None = None,
              period_column: str = "period") -> DataFrame:
    """Read a lake written by :func:`write_by_period`, period column included.

    With ``period`` the partition filter prunes every other month's folder.
    """
    full = StructType([*schema.fields, StructField(period_column, StringType())])
    df = (spark.read.schema(full).options(**_CSV_READ_OPTIONS).option("header", "true")
          .option("enforceSchema", "false").csv(root))
    if period is not None:
        df = df.where(F.col(period_column) == F.lit(period))
    return df
