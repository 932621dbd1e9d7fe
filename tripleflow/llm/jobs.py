"""Named corpus jobs: each takes a session and a folder of Parquet tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleflow.llm.audit import audit_filters, mark_repeats, text_digest, text_failures
from tripleflow.llm.decontaminate import find_passages
from tripleflow.llm.language import identify_language, learn_dictionaries
from tripleflow.llm.near_duplicates import near_duplicates
from tripleflow.llm.outliers import judge_quality
from tripleflow.llm.packing import pack_documents
from tripleflow.llm.passages import repeated_passages
from tripleflow.llm.pieces import decode_pieces, encode_pieces
from tripleflow.llm.quality import score_quality
from tripleflow.llm.secrets import RULES, scan_versions
from tripleflow.llm.sharding import shuffle_into_shards
from tripleflow.llm.toxicity import score_toxicity, train_toxicity
from tripleflow.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The cross-validation fold of a document: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by pairs of words?"""
    return near_duplicates(_table(spark, root, "documents"), shingle_words=2)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each token of the corpus goes when documents are packed into training windows."""
    packed = pack_documents(_table(spark, root, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which passages of 50 words or more occur in several documents?"""
    return repeated_passages(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """How many credentials does each document hold, and where?"""
    scanned = scan_versions(_table(spark, root, "documents").select("doc_id", "text"), work_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *(count(rule.kind) for rule in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document of good quality?  Every fourth fold is left out of the training."""
    docs = _table(spark, root, "documents")
    scores = score_quality(docs, _table(spark, root, "labels").where(_fold(4) != 2))
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark?"""
    return find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Which language is each document written in?  Every fifth fold is left out of the training."""
    docs = _table(spark, root, "documents")
    dictionaries = learn_dictionaries(docs.where(_fold(5) != 0))
    return identify_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where does each document go when the corpus is shuffled into 16 shards?"""
    placed = shuffle_into_shards(_table(spark, root, "documents").select("doc_id", "text"))
    data = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                         F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules and are no outliers of their language and source?"""
    judged = judge_quality(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document toxic?  Every fifth fold is left out of the training."""
    docs = _table(spark, root, "documents")
    model = train_toxicity(docs, _table(spark, root, "labels").where(_fold(5) != 0))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """How many SentencePiece tokens has each document, and do they spell it again?"""
    encoded = encode_pieces(_table(spark, root, "documents"), piece_model_file())
    return decode_pieces(encoded, piece_model_file()).select("doc_id", (F.octet_length("token_bytes") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_bytes", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What does each of five text filters remove, in every order, in each source?

    The fifth filter, E, fails a text that a document of a smaller id has too.
    """
    failures = text_failures(F.col("text"))
    rows = _table(spark, root, "documents").select(
        "doc_id", "source", text_digest(F.col("text")).alias("digest"), *(failed.alias(name) for name, failed in failures.items()))
    labels = _table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = mark_repeats(rows, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return audit_filters(rows, {name: F.col(name) for name in "ABCDE"}, F.col("source"), F.col("good"), F.col("toxic"))
