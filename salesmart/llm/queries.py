"""One query per operator over tables stored as Parquet under one folder.

Each takes a session and the folder that holds ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels``, applies its operator to every row
and returns the result in compact columns: ids, counts, digests and scores.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, language_model, mixing, near_dedup, quality, secret_scan, target_sampling, token_files, url_filter, vector_search, warc, word_bpe
from salesmart.llm.storage import stored
from salesmart.session import scratch_path
from salesmart.sources.tables import read_table

#: Id that ends each document in the token files.
END_ID = 2


def default_tokenizer() -> str:
    """Path of the byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_word_tokenizer() -> str:
    """Path of the tokenizer with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """CRC-32 of an id's decimal digits modulo ``divisor``, which splits documents into folds."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % divisor, F.lit(0))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), width=2)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page, by the default rules and listed sites."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    found = decontaminate.match_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def trained_quality(docs: DataFrame, labels: DataFrame, fold: int | None = None) -> tuple[DataFrame, quality.QualityModel]:
    """Text statistics of ``docs``, stored, and the model fitted to their labels, without fold ``fold`` of four."""
    rows = stored(quality.features(docs, [c for c in docs.columns if c != "text"]), "quality-features")
    labels = labels.select("doc_id", "quality").where("quality is not null").distinct()
    learned = labels if fold is None else labels.where(id_remainder(4) != fold)
    return rows, quality.train(rows.select("doc_id", "x").join(learned, "doc_id"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out fold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rows, model = trained_quality(docs, read_table(spark, root, "labels"), fold=2)
    return quality.scored(rows, model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and indexed from them."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), path)
    history = warc.capture_history(spark, path)
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token files, and each one's place, length and checksum read from them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer or default_tokenizer(), END_ID)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the default mix takes of each document."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document by a model that never saw the held-out seventh."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = language_model.score_documents(docs, docs.where(id_remainder(7) != 2))
    return scores.withColumn("held_out", id_remainder(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, by patterns and by a network trained on their findings."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in secret_scan.KINDS[:3]),
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_words_encoded(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document encoded within words and decoded again: number of ids and digests of ids and text."""
    path = tokenizer or default_word_tokenizer()
    rows = word_bpe.decode(word_bpe.encode(read_table(spark, root, "documents"), path), path)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn for words like those of the benchmark."""
    return target_sampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), percent=10)
