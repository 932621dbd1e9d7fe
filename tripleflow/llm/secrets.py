"""Find credentials in texts, each distinct text scanned once per rule version.

A ledger keeps the spans found in every blob, named by the SHA-256 of its text.
A scan looks only at pairs of blob and rule version that the ledger lacks, and
joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Rule:
    """A pattern; the given group of a match must have ``least`` characters for it to count."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]++", 0, 16),
)

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """The (start, end) of a rule's matches in characters, end exclusive.

    The matches and the pieces between them give every position.  Most texts
    match nowhere, and for them only the first expression runs.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    captured = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.split(text, rule.pattern, -1)
    steps = F.arrays_zip(
        F.transform(pieces, F.char_length).alias("gap"), F.transform(matches, F.char_length).alias("size"),
        F.transform(captured, F.char_length).alias("own"))
    start = F.lit(0).cast("int")
    empty = F.array().cast("array<struct<start:int,end:int,own:int>>")
    walked = F.aggregate(
        steps, F.struct(start.alias("at"), empty.alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(x["own"] >= rule.least, F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["size"]).alias("end"),
                x["own"].alias("own"))))).otherwise(acc["found"]).alias("found")))["found"]
    likely = F.exists(captured, lambda m: F.char_length(m) >= rule.least)
    return F.when(likely, F.transform(walked, lambda x: F.struct(x["start"], x["end"])))


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger_path: str, text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with a column ``findings``: all spans of its text as (start, kind, end).

    Findings are ordered by start, then by the rules' order.  A null text counts
    as empty and has none.  Every row is returned, repeated ones too, and other
    columns pass through, and an input column ``findings`` is replaced.  The ledger at ``ledger_path`` (any folder that all
    executors reach) grows by the blobs and rule versions not seen before, those
    without findings included; scanning the same texts again reads no regex.
    """
    spark, versions = versions.sparkSession, versions.drop("findings")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    blob = F.sha2(text, 256)
    wanted = spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int")
    seen = _ledger(spark, ledger_path).join(F.broadcast(wanted), ["kind", "version"], "left_semi")
    scanned = seen.groupBy("blob").agg(F.collect_set("kind").alias("scanned"))
    blobs = versions.select(text.alias("text")).distinct().withColumn("blob", F.sha2("text", 256))
    new = blobs.join(scanned, "blob", "left") if not seen.isEmpty() else blobs.withColumn(
        "scanned", F.lit(None).cast("array<string>"))
    fresh = new.where(F.coalesce(F.size("scanned"), F.lit(0)) < len(rules)).select(
        "blob", F.explode(F.filter(F.array(*[
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                     F.coalesce(spans(F.col("text"), r), F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
            for r in rules]), lambda x: ~F.coalesce(F.array_contains("scanned", x["kind"]), F.lit(False)))).alias("row"))
    fresh.select("blob", "row.*").write.mode("append").parquet(ledger_path)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    found = (_ledger(spark, ledger_path).where(F.size("spans") > 0)
             .join(F.broadcast(wanted), ["kind", "version"], "left_semi")
             .select("blob", F.explode("spans").alias("span"), "kind").distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 F.col("span.start").alias("start"), order[F.col("kind")].alias("rank"),
                 F.col("kind"), F.col("span.end").alias("end")))).alias("findings")))
    return (versions.withColumn("__blob", blob).join(found.withColumnRenamed("blob", "__blob"), "__blob", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)))
            .drop("__blob"))


def mask_secrets(scanned: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace every found span by ``<secret>``; overlapping spans become one, null stays null."""
    start, end = (lambda x: x["start"]), (lambda x: x["end"])
    text = F.col(text_column)
    state = F.aggregate(
        "findings", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, x: F.when(end(x) <= acc["at"], acc).otherwise(F.struct(
            F.concat(acc["out"], F.when(start(x) >= acc["at"], F.concat(
                F.substring(text, acc["at"] + 1, start(x) - acc["at"]), F.lit("<secret>"))).otherwise(F.lit("")))
            .alias("out"), end(x).alias("at"))))
    masked = F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return scanned.withColumn(text_column, F.when(F.size("findings") > 0, masked).otherwise(text)).drop("findings")
