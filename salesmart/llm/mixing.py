"""Mix sources of documents to target weights without sorting the corpus.

Sizes are summed by source and hash bucket. Running sums over the buckets of a
source show in which bucket its word budget ends; only the documents of that
one bucket are summed again, by the next bits of their hashes. The result is
one hash threshold per source: a plain filter takes the documents below it, and
a smaller budget always takes a subset of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Source weights by rank; they repeat when there are more sources.
WEIGHTS = (5, 2, 1)
#: A source may be repeated up to this many times to reach its target.
MAX_REPEATS = 3
#: Bits of the document hash that one histogram resolves.
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per document with ``source`` and ``size``. Sources in
    code-point order, null last, take the weights in turn and share the total
    size. No target exceeds ``max_repeats`` times its source's size; what is cut
    off goes to the other sources by weight. All of it runs on one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_repeats
    ranked = per_source.withColumn("weight", weight).withColumn("limit", limit)
    # Sources whose limit is low for their weight reach it first.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    total = Window.partitionBy()
    share = (F.sum("source_size").over(total) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest)
    fits = (ranked.withColumns({"share": share, "place": F.row_number().over(order)})
            .withColumn("fits", F.col("share") <= F.col("limit") / F.col("weight")))
    level = F.min(F.when(F.col("fits"), F.struct("place", "share"))).over(total)["share"]
    target = F.least(F.col("limit").cast("double"), F.coalesce(level * F.col("weight"), F.col("limit").cast("double")))
    return fits.select("source", "source_size", target.alias("target"))


def _boundary(keyed: DataFrame, budgets: DataFrame, low_bit: int) -> DataFrame:
    """For each source, the bucket of ``keyed`` where its budget ends.

    All hashes in buckets below ``bucket`` fit; ``budget`` is what remains after
    them and ``words`` the size of the bucket itself.
    """
    bucket = F.shiftright("hash", low_bit).bitwiseAND((1 << BUCKET_BITS) - 1)
    sums = keyed.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    within = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    taken = sums.withColumn("before", F.coalesce(F.sum("words").over(within), F.lit(0)))
    budgets = budgets.withColumnRenamed("source", "_source")
    joined = taken.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("before") <= F.col("budget"))
    last = F.max(F.struct("bucket", "before", "words")).alias("last")
    return joined.groupBy("source", "budget").agg(last).select(
        "source", (F.col("budget") - F.col("last.before")).alias("budget"), "last.bucket", "last.words")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``.

    ``repeats`` says how often the mix takes the document: the whole part of
    target / source size for every document, and once more for those whose hash
    lies below their source's threshold. The hash depends on id and text alone,
    so reruns agree; equal rows are taken together. Documents without words have
    size 0 and are repeated like the others of their source; a source without any
    words gives none. An empty table gives an empty result. Columns of ``docs`` with the added names are replaced.
    """
    added = ("size", "source_size", "target", "repeats", "hash")
    docs = docs.drop(*added)
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    sized = stored(docs.select("source", word_count(F.col("text")).alias("size"), hashed.alias("hash")), "mix-sizes")
    targets = stored(source_targets(sized, weights, max_repeats), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.select("source", (F.col("target") - whole * F.col("source_size")).alias("budget"))
    high, low = 63 - BUCKET_BITS, 63 - 2 * BUCKET_BITS
    first = stored(_boundary(sized, budgets, high), "mix-buckets")
    in_bucket = sized.join(
        first.select(F.col("source").alias("_s"), F.col("bucket").alias("_b")),
        F.col("source").eqNullSafe(F.col("_s")) & (F.shiftright("hash", high) == F.col("_b")), "left_semi")
    second = _boundary(in_bucket, first.select("source", "budget"), low)
    # What the last small bucket holds is taken if that comes nearer to the target; without words it never does.
    nearer = (2 * F.col("b.budget") >= F.col("b.words")) & (F.col("b.words") > 0)
    threshold = F.shiftleft("a.bucket", high) + F.shiftleft(F.col("b.bucket") + nearer.cast("int"), low)
    limits = (targets.alias("t")
              .join(first.alias("a"), F.col("t.source").eqNullSafe(F.col("a.source")), "left")
              .join(second.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source")), "left")
              .select(F.col("t.source").alias("_source"), "source_size", "target", whole.alias("_whole"), threshold.alias("_limit")))
    limits = stored(limits, "mix-limits")
    return (docs.withColumn("size", word_count(F.col("text"))).withColumn("hash", hashed)
            .join(limits, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("repeats", F.least(F.lit(max_repeats), F.col("_whole") + (F.col("hash") < F.col("_limit")).cast("int")).cast("int"))
            .drop("_source", "_whole", "_limit", "hash"))
