"""Prepare a text corpus for training: five stages, each stored before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripleflow.llm.batches import restrict, stored
from tripleflow.llm.decontaminate import drop_contaminated
from tripleflow.llm.jobs import tokenizer_file
from tripleflow.llm.language import identify_language, learn_dictionaries
from tripleflow.llm.near_duplicates import near_duplicates
from tripleflow.llm.packing import pack_documents
from tripleflow.llm.secrets import mask_secrets, scan_versions
from tripleflow.session import work_dir


#: Texts that go to a Python worker at once.  Spark's default of 10,000 takes hundreds of megabytes
#: in each task, as a batch exists several times on its way to the worker and back.
BATCH_TEXTS = 1000


def small_batches(spark: SparkSession) -> None:
    """Let the session send at most BATCH_TEXTS rows to a Python worker at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_TEXTS:
        spark.conf.set(name, str(BATCH_TEXTS))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between languages go."""
    small_batches(spark)
    columns = docs.columns
    return identify_language(docs, learn_dictionaries(docs)).where("lang_accepted").select(*columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each text of a document."""
    small_batches(spark)
    copies = stored(near_duplicates(docs).where("not kept").select("doc_id"), "dropped-copies")
    kept = restrict(docs, copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = restrict(kept, repeated, "doc_id", "left_anti")
    return once.union(restrict(kept, repeated, "doc_id").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    small_batches(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every credential masked and the character count kept true."""
    columns = docs.columns
    masked = mask_secrets(scan_versions(docs, work_dir(spark, "secret-ledger")))
    if "n_chars" in columns:
        masked = masked.selectExpr(*(
            f"cast(if(n_chars is null, null, char_length(text)) as {docs.schema[c].dataType.simpleString()}) as n_chars"
            if c == "n_chars" else f"`{c}`" for c in columns))
    return masked.select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training windows of several lengths."""
    small_batches(spark)
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
