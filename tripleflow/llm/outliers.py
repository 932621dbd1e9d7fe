"""Quality rules with robust outlier rejection by minimum covariance determinant.

Per language and source, the centre and covariance are those of the three quarters
of texts that lie closest together.  They are found by repeated concentration: keep the
closest texts, estimate again, until the determinants stop falling.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import BROADCAST_BYTES, stored
from tripleflow.llm.statistics import COUNTS, feature_matrix, with_counts

#: Columns of feature_matrix that are compared.  Length, repeats and vocabulary are left to the
#: base rules: they vary so much among good texts that no distance tells.
COMPARED = (1, 2, 6, 7, 8, 9)
SIZE = len(COMPARED)
CORE_SHARE = 0.75
#: Groups with fewer texts are pooled within their language.  Pools that are still smaller are
#: judged by the estimates of all texts.
LEAST_ROWS = 100
#: Smallest standard deviation of a statistic, so that one which hardly varies cannot reject noise.
FLOOR = 0.03
#: A text is rejected beyond the chi-squared quantile of this many normal standard deviations.
DEVIATIONS = 10.0

#: More than a row of estimates takes, without its group's name.
_ROW_BYTES = 512
_PAIRS = list(combinations_with_replacement(range(SIZE), 2))


def _quantile(deviations: float) -> float:
    """Chi-squared quantile with SIZE degrees of freedom (Wilson and Hilferty's formula)."""
    spread = 2 / (9 * SIZE)
    return SIZE * (1 - spread + deviations * spread ** 0.5) ** 3


def _distance() -> Column:
    terms = [(F.col(f"x{i}") - F.col(f"m{i}")) * (F.col(f"x{j}") - F.col(f"m{j}")) * F.col(f"p{i}_{j}") * (1 if i == j else 2)
             for i, j in _PAIRS]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def _estimates(moments: DataFrame) -> DataFrame:
    """Centre, inverse covariance and log determinant per group, from its sums."""
    names = [*(f"m{i}" for i in range(SIZE)), *(f"p{i}_{j}" for i, j in _PAIRS), "volume"]

    def invert(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                n = row["n"]
                mean = np.array([row[f"s{i}"] for i in range(SIZE)]) / n
                cov = np.zeros((SIZE, SIZE))
                for i, j in _PAIRS:
                    cov[i, j] = cov[j, i] = row[f"s{i}_{j}"] / n - mean[i] * mean[j]
                cov += FLOOR ** 2 * np.eye(SIZE)
                inverse = np.linalg.inv(cov)
                rows.append([*mean, *(inverse[i, j] for i, j in _PAIRS), np.linalg.slogdet(cov)[1]])
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("cell"), *(pa.array(c, pa.float64()) for c in columns)], ["cell", *names])

    return moments.mapInArrow(invert, "cell string, " + ", ".join(f"{n} double" for n in names))


def _moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("cell").agg(
        F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(SIZE)),
        *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in _PAIRS))


def _statistics(counts: DataFrame) -> DataFrame:
    """``counts`` with the columns x0, x1, ... of comparable statistics."""
    names = [f"x{i}" for i in range(SIZE)]

    def compute(batches):
        for batch in batches:
            matrix = feature_matrix(batch)[:, COMPARED]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(matrix[:, i]) for i in range(SIZE))], [*batch.schema.names, *names])

    return counts.mapInArrow(compute, counts.withColumns({n: F.lit(0.0) for n in names}).schema)


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """(id, counts of the text, base_failed, distance, kept) for every row.

    Base rules reject texts under 50 words and texts of which more than half the
    words stand in repeated runs of three.  Of the others, ``kept`` is false where
    the squared Mahalanobis distance to the text's language and source is extreme.
    Null languages and sources are groups of their own, a null or empty text fails the
    base rules, repeated rows are each judged, and an empty table gives no rows.
    Groups under LEAST_ROWS are judged with others of their language, or else by the
    estimates of all texts.  Distances count for less where few texts back them.
    """
    counts = with_counts(docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(lang_column), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_column), F.lit("")).alias("source"), F.col(text_column).cast("string").alias("text")))
    table = stored(_statistics(counts), "text-statistics").withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    sizes = table.where("not base_failed").groupBy("lang", "source").count()
    pools = stored(
        sizes.join(sizes.groupBy("lang").agg(F.sum(F.when(F.col("count") < LEAST_ROWS, F.col("count"))).alias("pool")), "lang")
        .select("lang", "source", F.when(F.col("count") >= LEAST_ROWS, F.to_json(F.array("lang", "source")))
                .when(F.col("pool") >= LEAST_ROWS, F.to_json(F.array("lang"))).otherwise("[]").alias("cell")), "cells")
    rows, names_bytes = pools.agg(F.count("*"), F.sum(F.octet_length(F.concat("lang", "source", "cell")))).first()
    # every table below has at most one row for each of these; few are broadcast, many are shuffled
    beside = F.broadcast if rows * _ROW_BYTES + (names_bytes or 0) <= BROADCAST_BYTES else lambda side: side
    good = table.where("not base_failed").join(beside(pools), ["lang", "source"])
    if not pools.where("cell = '[]'").isEmpty():
        good = good.where("cell <> '[]'").union(good.withColumn("cell", F.lit("[]")))

    # start: closest to the medians, in units of the median deviation
    names = [f"x{i}" for i in range(SIZE)]
    half = lambda c: F.percentile_approx(c, F.lit(0.5), F.lit(1000))
    medians = stored(good.groupBy("cell").agg(*(half(F.col(x)).alias(f"c{x}") for x in names)), "medians")
    off = good.join(beside(medians), "cell")
    spreads = stored(medians.join(off.groupBy("cell").agg(
        *(half(F.abs(F.col(x) - F.col(f"c{x}"))).alias(f"d{x}") for x in names)), "cell"), "deviations")
    distance = sum((((F.col(x) - F.col(f"c{x}")) / (F.col(f"d{x}") + FLOOR)) ** 2 for x in names), F.lit(0.0))
    current, lowest = good.join(beside(spreads), "cell").withColumn("distance", distance), None
    while True:
        edges = stored(current.groupBy("cell").agg(
            F.percentile_approx("distance", F.lit(CORE_SHARE), F.lit(1000)).alias("edge")), "core-edges")
        core = current.join(beside(edges), "cell").where("distance <= edge")
        estimates = stored(_estimates(_moments(core)), "estimates")
        volumes = estimates.select("cell", "volume")
        current = good.join(beside(estimates), "cell").withColumn("distance", _distance())
        if lowest is not None:  # go on while the determinant of any group falls
            volumes = stored(lowest.join(volumes.withColumnRenamed("volume", "new"), "cell").select(
                "cell", F.least("volume", "new").alias("volume"), F.expr("new <= volume - 0.01").alias("fell")), "volumes")
            if volumes.where("fell").isEmpty():
                break
        lowest = volumes.select("cell", "volume")

    # the core's distances are scaled so that their median is that of the chi-squared law
    scale = stored(current.groupBy("cell").agg(half(F.col("distance")).alias("middle"), F.count("*").alias("n")), "scales")
    cells = pools.join(estimates, "cell").join(scale, "cell")
    judged = (table.join(beside(cells), ["lang", "source"], "left")
              .withColumn("distance", F.when(~F.col("base_failed"), _distance() * _quantile(0.0) / F.col("middle"))))
    backed = F.greatest(F.col("n") - SIZE, F.lit(0)) / F.col("n")  # as in Hotelling's law for small samples
    extreme = F.col("distance") * backed > _quantile(DEVIATIONS)
    return judged.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & ~F.coalesce(extreme, F.lit(False))).alias("kept"))
