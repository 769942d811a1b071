"""From a raw crawl to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table; the next stage
works on what it kept. All stages but the last return the columns of
``documents``. ``sf_dir`` is the folder with ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import decontaminate, exact, language, near, packing
from opslake.llm.corpus import read_table, stored
from opslake.llm.jobs import tokenizer_file

#: Texts whose most likely language is less likely than this are no text in any known language.
LEAST_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a language that the corpus has labels for; texts without a letter go."""
    network = language.train(language.training_passages(docs, F.lit(True)))
    found = language.identify(docs, network)
    if network is not None:
        found = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-identical texts."""
    return near.drop_near_copies(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut text of benchmark items out; drop documents that are mostly such text."""
    return decontaminate.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of token ids."""
    return packing.packed_sequences(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark text", benchmark_text),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
