"""Surface statistics of whole texts, as counts that quality rules and classifiers share."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks that prose rarely has.
SYMBOLS = re.compile(r"[#*$%&|<>]")
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_ENDS = re.compile(r"[.!?]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_echoes", "n_upper", "n_sentence_ends", "n_lines", "longest_word")


def text_counts(text: str) -> tuple[int, ...]:
    """The COUNTS of one text; echoes are words equal to the word before."""
    words = _WORDS.findall(text)
    ids: dict[str, int] = {}
    codes = np.array([ids.setdefault(w, len(ids)) for w in words], np.int64)
    repeated = 0
    if len(words) >= 3 and len(ids) < 1 << 21:
        windows = (codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:]
    elif len(words) >= 3:  # too many words for packed numbers
        seen: dict[tuple, int] = {}
        windows = np.array([seen.setdefault(w, len(seen)) for w in zip(words, words[1:], words[2:])])
    if len(words) >= 3:
        _, back, count = np.unique(windows, return_inverse=True, return_counts=True)
        twice = count[back] >= 2
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k:k + len(twice)] |= twice
        repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if _WORDS.search(line)]
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated,
            len(ids), int((codes[1:] == codes[:-1]).sum()), len(_UPPER.findall(text)), len(_ENDS.findall(text)),
            len(lines), max(map(len, words), default=0))


def with_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with the COUNTS of it; a null text counts as empty."""
    kept = docs.drop(*COUNTS)
    rest = [c for c in kept.columns if c != text_column]

    def count(batches):
        for batch in batches:
            rows = [text_counts(text.as_py() or "") for text in batch.column(text_column)]
            columns = zip(*rows) if rows else [[] for _ in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *(pa.array(c, pa.int64()) for c in columns)], [*rest, *COUNTS])

    return kept.mapInArrow(count, kept.select(*rest).withColumns({c: F.lit(0).cast("long") for c in COUNTS}).schema)


def feature_matrix(table: pa.RecordBatch) -> np.ndarray:
    """Length-free statistics in comparable ranges, one row per text."""
    c = {name: table.column(name).to_numpy(zero_copy_only=False).astype(float) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        np.log1p(c["n_words"]) / 4, np.log(chars / words), np.sqrt(c["n_symbols"] / chars),
        np.sqrt(c["n_dup_lines"] / np.maximum(c["n_lines"], 1)), np.sqrt(c["n_repeat_words"] / words),
        (c["n_distinct_words"] / words) * np.sqrt(words) / 30, np.sqrt(c["n_echoes"] / words),
        np.sqrt(c["n_upper"] / chars), np.sqrt(c["n_sentence_ends"] / words),
        np.log1p(c["longest_word"]) / 4], axis=1)
