"""Quality scores: random Fourier features, ridge regression and isotonic calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import stored
from tripleflow.llm.statistics import feature_matrix, with_counts

#: Random features that stand for the Gaussian kernel, the kernel's width, and the ridge penalty.
FEATURES = 96
WIDTH = 0.5
RIDGE = 1e-3
#: Bins of raw scores that the calibration counts labels in.
BINS = 2000


def fourier_features(statistics: np.ndarray) -> np.ndarray:
    """Cosines whose products approximate exp(-|x - y|^2 / (2 * WIDTH^2)), and a constant."""
    rng = np.random.default_rng(11)
    waves = rng.normal(0, 1 / WIDTH, (statistics.shape[1], FEATURES))
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    out = np.cos(statistics @ waves + shift) * np.sqrt(2 / FEATURES)
    return np.hstack([out, np.ones((len(out), 1))])


def fit_ridge(examples: DataFrame) -> np.ndarray:
    """Weights from normal equations that partitions sum up; ``label`` is 0 or 1."""
    size = FEATURES + 2

    def moments(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                label = batch.column("label").to_numpy(zero_copy_only=False).astype(float)[:, None]
                x = np.hstack([fourier_features(feature_matrix(batch)), label])
                total += x.T @ x
        row, column = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row * size + column), pa.array(total[row, column])], ["cell", "value"])

    total = np.zeros(size * size)
    for cell, value in examples.mapInArrow(moments, "cell long, value double").groupBy("cell").sum("value").collect():
        total[cell] = value
    total = total.reshape(size, size)
    gram, target = total[:-1, :-1], total[:-1, -1]
    gram = gram + np.triu(gram, 1).T
    return np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(size - 1), target)


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The non-decreasing label share per bin that fits best; empty bins take their neighbour's."""
    blocks: list[list[float]] = []
    for good, all_, at in zip(positives, totals, range(len(totals))):
        if all_:
            blocks.append([good, all_, at])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                good, all_, _ = blocks.pop()
                blocks[-1][0] += good
                blocks[-1][1] += all_
    if not blocks:
        return np.full(len(totals), 0.5)
    starts = [b[2] for b in blocks]
    shares = np.array([b[0] / b[1] for b in blocks])
    return shares[np.maximum(np.searchsorted(starts, np.arange(len(totals)), side="right") - 1, 0)]


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """(id, score) for every row of ``docs``; higher means that label 1 is likelier.

    All rows of ``labels`` with a label of 0 or 1 train the model: three quarters
    fit the ridge weights and the others calibrate them.  Null labels and ids
    without a document teach nothing.  A null text is scored like an empty one;
    without any label every score is 0.5.  Texts are read once; the fit and the
    scores use their stored statistics.
    """
    counts = stored(with_counts(docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))), "text-counts")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    examples = counts.join(known, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(4)))
    weights = fit_ridge(examples.where("part > 0"))

    def raw(batch):
        return np.clip((fourier_features(feature_matrix(batch)) @ weights * BINS).astype(int), 0, BINS - 1)

    def bins(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(raw(batch) if len(batch) else [], pa.int64()), batch.column("label")], ["bin", "label"])

    good, total = np.zeros(BINS), np.zeros(BINS)
    for at, positive, count in (examples.where("part = 0").mapInArrow(bins, "bin long, label int")
                                .groupBy("bin").agg(F.sum("label"), F.count("*")).collect()):
        good[at], total[at] = positive, count
    shares = isotonic(good, total)

    def score(batches):
        for batch in batches:
            values = shares[raw(batch)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, pa.float64())], ["id", "score"])

    schema = counts.select("id").withColumn("score", F.lit(0.0)).schema
    return counts.mapInArrow(score, schema).withColumnRenamed("id", id_column)
