"""From raw documents to training tokens, in stages that each keep their result.

Low-quality documents go, one of each group of near-duplicates stays, passages
of benchmark items are cut out, sources are mixed to their target weights, and
the mix is stored as token ids. Every stage but the last returns the columns of
``documents``; its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, mixing, near_dedup, quality, token_files
from salesmart.llm.columns import passing_others
from salesmart.llm.queries import END_ID, default_tokenizer
from salesmart.llm.storage import stored
from salesmart.session import scratch_path
from salesmart.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on all labelled ones, takes for good rather than bad.

    Null and empty texts are judged like any other, repeated rows alike. Where no
    good or no bad document is labelled, nothing tells them apart and all stay.
    Without documents there are no rows.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality").where("quality is not null").distinct()
    # Only the short text statistics meet the labels, so texts are never shuffled.
    labelled = quality.features(docs.select("doc_id", "text"), ["doc_id"]).join(labels, "doc_id")
    model = quality.train(stored(labelled.select("x", "quality"), "labelled-features"))
    if not model.informed:
        return docs
    good = lambda d: quality.scored_texts(d, model).where(F.col("score") >= quality.ACCEPTED).select(d.columns)
    return passing_others(docs, ("text",), good)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those that mostly consist of them go."""
    return decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for.

    A null source counts as one of its own. Null and empty texts are repeated or
    left out like others of their source. Equal rows are taken together.
    Without documents there are no rows.
    """

    def repeated(docs: DataFrame) -> DataFrame:
        mixed = mixing.mix_sources(docs).where("repeats > 0")
        return mixed.withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats"))).select(docs.columns)

    return passing_others(docs, ("doc_id", "text", "source"), repeated)


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, read from the files they are stored in.

    Null and empty texts give the end id alone, repeated rows one entry each, in
    order of id. Without documents there are no rows.
    """
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, default_tokenizer(), END_ID)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("source mixing", mix),
    ("token files", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
