"""Toxicity by a subsequence string kernel, Nyström landmarks and a linear support vector machine.

The kernel counts three letters that two words share in order, with gaps allowed
at a price, so inserted characters change little.  A text is as toxic as its most
toxic word.  Words are learned from texts labelled as a whole: of a toxic text only
the words that look most toxic so far count as positive.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bound of the training sample: labelled texts of each class.
SAMPLE_TEXTS = 1500
LANDMARKS = 300
DECAY = 0.5
#: Distances from the first letter to the second, and from there to the third.
GAPS = ((1, 1), (1, 2), (2, 1), (1, 3), (2, 2), (3, 1))
_SIZE = 64
_START = 63
_SLICE_CHARS = 1 << 19

_CLASS = np.zeros(1 << 16, np.uint8)  # 0: not a letter, 64: white space
for _code in range(1 << 16):
    _char = chr(_code)
    if _char.isspace():
        _CLASS[_code] = _SIZE
    elif _char.isalpha():
        _low = ord(_char.lower()[0])
        _CLASS[_code] = _low - 96 if 97 <= _low <= 122 else 27 + _low % 36


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter classes of all words with a start mark each, their word, and each word's text.

    Marks and digits inside a word are passed over.
    """
    codes = np.frombuffer(" ".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = np.concatenate([[_SIZE], np.where(codes < len(_CLASS), _CLASS[np.minimum(codes, len(_CLASS) - 1)], 0)])
    lengths = np.array([len(t) + 1 for t in texts])
    owner = np.concatenate([[0], np.repeat(np.arange(len(texts)), lengths)])[:len(kinds)]
    kept = np.flatnonzero(kinds)
    kinds, owner = kinds[kept], owner[kept]
    space = kinds == _SIZE
    word = np.cumsum(space) - 1
    first = np.flatnonzero(space)
    owner_of_word = owner[np.minimum(first + 1, len(owner) - 1)]
    return np.where(space, _START, kinds).astype(np.int64), word, owner_of_word


def subsequences(kinds: np.ndarray, word: np.ndarray):
    """(positions, codes, weight) of all triples of letters inside one word."""
    for a, b in GAPS:
        n = len(kinds) - a - b
        if n > 0:
            at = np.flatnonzero(word[:n] == word[a + b:])
            yield at, (kinds[at] * _SIZE + kinds[at + a]) * _SIZE + kinds[at + a + b], DECAY ** (a + b)


def norms(word: np.ndarray, words: int) -> np.ndarray:
    """The kernel norm of each word, as if none of its triples occurred twice."""
    length = np.bincount(word, minlength=words)
    square = sum(DECAY ** (2 * (a + b)) * np.maximum(length - a - b, 0) for a, b in GAPS)
    return np.sqrt(np.maximum(square, DECAY ** 4))


def word_scores(table: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's kernel expansion, read from the folded ``table``, and the text it stands in."""
    kinds, word, owner = letters(texts)
    total = np.zeros(len(owner))
    for at, codes, weight in subsequences(kinds, word):
        total += np.bincount(word[at], table[codes] * weight, minlength=len(owner))
    return total / norms(word, len(owner)), owner


def kernel(left: list[str], right: list[str]) -> np.ndarray:
    """Kernel values of all pairs of two lists of words; only triples that ``right`` has take memory."""
    sides = []
    for words in (left, right):
        kinds, word, _ = letters(words)
        scale = norms(word, len(words))
        sides.append([(word[at], codes, weight / scale[word[at]]) for at, codes, weight in subsequences(kinds, word)])
    used = np.unique(np.concatenate([np.zeros(0, np.int64), *(codes for _, codes, _ in sides[1])]))
    place = np.full(_SIZE ** 3, -1)
    place[used] = np.arange(len(used))
    vectors = np.zeros((len(used), len(right)))
    for word, codes, weight in sides[1]:
        np.add.at(vectors, (place[codes], word), weight)
    out = np.zeros((len(left), len(right)))
    for word, codes, weight in sides[0]:
        shared = np.flatnonzero(place[codes] >= 0)
        for at in range(0, len(shared), 5_000):
            part = shared[at:at + 5_000]
            np.add.at(out, word[part], vectors[place[codes[part]]] * weight[part, None])
    return out


def support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss (y is -1 or 1), by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        own = x[active] * weight[active, None]
        new = np.linalg.solve(own.T @ x[active] + penalty * weight.sum() * np.eye(len(w)), own.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


class ToxicityModel:
    """Folded kernel weights, and the logistic curve from a text's highest word to its score."""

    def __init__(self, texts: list[str], toxic: list[int]):
        self.table, self.slope, self.middle = np.zeros(_SIZE ** 3), 1.0, 0.0
        toxic = np.array(toxic, bool)
        if not toxic.any() or toxic.all():
            return
        seen = [Counter(), Counter()]
        words_of = []
        for text, label in zip(texts, toxic):
            own = {"".join(filter(str.isalpha, w)) for w in text.lower().split()} - {""}
            words_of.append(own)
            seen[int(label)].update(own)
        clean, bad = seen
        odds = {w: np.log((n + 0.5) / (clean[w] + 0.5)) * np.sqrt(min(n, 30)) for w, n in bad.items()}
        suspects = sorted(odds, key=lambda w: (-odds[w], w))[:LANDMARKS // 2]
        usual = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0]))]
        landmarks = suspects + [w for w in usual if w not in set(suspects)][:LANDMARKS // 2]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        good = values > 1e-6 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        positives, negatives = suspects[:40], usual[:4000]
        for _ in range(4):
            words = positives + negatives
            x = np.hstack([kernel(words, landmarks) @ root, np.ones((len(words), 1))])
            y = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
            w = support_vector_machine(x, y, np.where(y > 0, len(negatives) / len(positives), 1.0))
            self._fold(landmarks, root @ w[:-1])
            peaks, tops = self._tops(texts)
            cut = np.quantile(peaks[~toxic], 0.98)
            found = {t for t, label in zip(tops, toxic) if label and t and clean[t] == 0}
            positives = sorted(found)[:4000] or positives
            hard = {t for t, label, p in zip(tops, toxic, peaks) if not label and t}
            negatives = list(dict.fromkeys(negatives + sorted(hard)))
        self._calibrate(peaks, toxic, cut)

    def _fold(self, landmarks: list[str], alpha: np.ndarray) -> None:
        kinds, word, _ = letters(landmarks)
        scale = alpha / norms(word, len(landmarks))
        self.table = np.zeros(_SIZE ** 3)
        for at, codes, weight in subsequences(kinds, word):
            np.add.at(self.table, codes, weight * scale[word[at]])

    def _tops(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        peaks, tops = [], []
        for text in texts:
            words = text.split()
            value, _ = word_scores(self.table, [" ".join(words)])
            best = int(value.argmax())
            peaks.append(value[best])
            tops.append("".join(filter(str.isalpha, words[best].lower())) if words else "")
        return np.array(peaks), tops

    def _calibrate(self, peaks: np.ndarray, toxic: np.ndarray, start: float) -> None:
        """Put 0.5 where the fewest sampled texts are on the wrong side."""
        cuts = np.unique(peaks)
        cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else np.array([start])
        high, low = np.sort(peaks[toxic]), np.sort(peaks[~toxic])
        wrong = np.searchsorted(high, cuts) / len(high) + 1 - np.searchsorted(low, cuts) / len(low)
        best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        self.middle = float(cuts[best[len(best) // 2]])
        self.slope = 4 / max(float(np.median(high)) - self.middle, 1e-3)

    def score(self, texts: list[str]) -> np.ndarray:
        """Scores from 0 to 1, one per text."""
        out = np.full(len(texts), -np.inf)
        first, held = 0, 0
        for at, text in enumerate(texts):
            held += len(text) + 1
            if held >= _SLICE_CHARS or at == len(texts) - 1:
                value, owner = word_scores(self.table, texts[first:at + 1])
                np.maximum.at(out, owner + first, value)
                first, held = at + 1, 0
        return 1 / (1 + np.exp(-np.clip(self.slope * (out - self.middle), -50, 50)))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> ToxicityModel:
    """Learn from at most SAMPLE_TEXTS labelled texts of each class, chosen by a hash of the id.

    Null labels, null texts and labels without a document teach nothing; with one
    class only, every text scores 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null")
    order = F.xxhash64("id")
    sample = [known.where(F.col("label") == value).orderBy(order, "id").limit(SAMPLE_TEXTS) for value in (0, 1)]
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(sample[0].union(sample[1])), "id").where("text is not null").collect())
    rows = sorted((r["id"], r["label"], r["text"]) for r in rows)
    return ToxicityModel([r[2] for r in rows], [r[1] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``; a null text is scored like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(texts), pa.float64())], ["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(score, texts.select("id").withColumn("score", F.lit(0.0)).schema
                            ).withColumnRenamed("id", id_column)
