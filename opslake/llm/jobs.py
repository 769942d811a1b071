"""The operators applied to the corpus tables of a folder, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import decontaminate, exact, extraction, language, lm, near, negatives, packing, personal, quality, shards, substrings, whitening
from opslake.llm.corpus import fold, read_table
from opslake.session import work_path

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which place of which 4096-token training sequence each document's tokens get."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file())


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each text that several documents share."""
    found = exact.exact_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, root, "benchmark"))
    hit = decontaminate.leaked_words()
    return found.select(
        "doc_id",
        "leaks.n_words",
        hit.alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-identical documents to which each document belongs, and which one stays."""
    return near.near_classes(read_table(spark, root, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    network = language.train(language.training_passages(docs, ~held_out))
    return language.identify(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from two thirds of the documents marked as good."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold("doc_id", 3) == 1
    scored = quality.score_quality(docs.select("doc_id", "text"), quality.train(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds each document, learned from four fifths of them."""
    held_out = fold("doc_id", 5) == 1
    scored = lm.score_texts(read_table(spark, root, "documents").select("doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur again."""
    return substrings.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).drop("kept_text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    found = extraction.extract_main_text(pages, extraction.train(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary shards of training sequences to the shared folder, and tell where each sequence is."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return shards.write_shards(docs, tokenizer_file(), work_path(spark, "llm", "training-shards"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings on their first four whitened components."""
    found = whitening.whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Similar embeddings of other labels for every hundredth embedding; every seventh label is moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_negatives(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, label=label)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [personal.count_of(F.col("ruled"), kind).alias(f"n_{kind}") for kind in personal.KINDS]
    digest = F.sha2(personal.as_text(F.col("ruled")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal.as_text(F.col("found")).alias("spans"))
