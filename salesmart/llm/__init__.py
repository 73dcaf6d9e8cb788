"""Operators for preparing language-model training data with Spark.

Near-duplicate grouping, URL filtering, secret scanning, benchmark
decontamination, quality scoring, vector search, web archives, token files,
language-model scoring and source mixing. Nothing outside this package
depends on it.
"""
