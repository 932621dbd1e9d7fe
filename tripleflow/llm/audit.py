"""How filters that run one after another overlap, in every order at once."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words end at ASCII white space only.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of one field of a packed counter: sums below 2**64 cannot reach the next field.
FIELD = 8


def text_failures(text: Column) -> dict[str, Column]:
    """Which of four text filters a text fails; a null text is an empty one.

    A: under 50 words.  B: distinct words are under 65 % of all.  C: over 5 % of
    the characters are capitals A-Z.  D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n_words, chars = F.size(words), F.char_length(text)
    capitals = chars - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": n_words < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * n_words,
            "C": 100 * capitals > 5 * chars, "D": text.rlike("[#$%&*|]")}


def text_digest(text: Column) -> Column:
    """SHA-256 of a text; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def mark_repeats(rows: DataFrame, id_column: str, digest_column: str, name: str = "repeats") -> DataFrame:
    """Add whether a smaller id has the same digest anywhere in the table.

    The smallest id of each digest is found first.  Rows then look for their own
    (digest, id) among those, so the copies of one text are spread over all
    tasks.  Rows without an id repeat nothing.
    """
    first = (rows.groupBy(digest_column).agg(F.min(id_column).alias(id_column))
             .where(F.col(id_column).isNotNull()).withColumn(name, F.lit(False)))
    return rows.join(first, [digest_column, id_column], "left").select(
        *rows.columns, F.coalesce(name, F.col(id_column).isNotNull()).alias(name))


def packed_outcomes(filters: str) -> tuple[list[tuple[str, int, str]], list[int], list[int]]:
    """Every step of every order, and for each mask of failed filters two packed counters.

    A counter is one integer with a field per step.  In the first, the fields of
    the steps that remove a text with this mask hold 1; in the second, those of
    steps whose filter it fails after it was removed.
    """
    steps = [("".join(order), at, order[at]) for order in permutations(filters) for at in range(len(filters))]
    removed, redundant = [], []
    for mask in range(1 << len(filters)):
        failed = {f for bit, f in enumerate(filters) if mask >> bit & 1}
        counters = [0, 0]
        for field, (order, at, letter) in enumerate(steps):
            if letter in failed:
                late = not failed.isdisjoint(order[:at])
                counters[late] |= 1 << 8 * FIELD * field
        removed.append(counters[0])
        redundant.append(counters[1])
    return steps, removed, redundant


def audit_filters(rows: DataFrame, failures: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part.

    ``failures`` maps one-letter filter names to the condition on which a row
    fails.  Returns (part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley), a row for each part, order and
    step, zeros included.  ``shapley`` is the filter's removals summed over all
    orders.  Null parts are the empty string and null conditions are false.

    Rows are counted per part and mask of failed filters before the shuffle, so
    a part with most rows costs no more than a small one.  A part's packed
    counters are then summed with those counts as weights: one number holds the
    results of all steps.  An empty table gives no rows.
    """
    filters = "".join(failures)
    steps, removed, redundant = packed_outcomes(filters)
    orders, numbers = [s[0] for s in steps], [s[1] + 1 for s in steps]
    letters = np.array([filters.index(s[2]) for s in steps])

    def unpack(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(FIELD * len(steps), "little"), "<u8").astype(np.int64)

    def weigh(counts: pd.DataFrame) -> pd.DataFrame:
        def summed(counters: list[int], weights: str) -> np.ndarray:
            return unpack(sum(counters[m] * int(n) for m, n in zip(counts["mask"], counts[weights])))

        gone = summed(removed, "n")
        alone = np.array([counts.loc[counts["mask"] == 1 << bit, "n"].sum() for bit in range(len(filters))])
        return pd.DataFrame({
            "part": counts["part"].iloc[0], "filter_order": orders, "step": numbers,
            "kept": counts["n"].sum() - gone.reshape(-1, len(filters)).cumsum(axis=1).ravel(),
            "removed": gone, "redundant": summed(redundant, "n"), "unique_fails": alone[letters],
            "good_lost": summed(removed, "good"), "toxic_lost": summed(removed, "toxic"),
            "shapley": np.bincount(letters, gone).astype(np.int64)[letters]})

    mask = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures.values())), F.lit(0))
    counted = rows.groupBy(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))
    return counted.groupBy("part").applyInPandas(
        weigh, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")
