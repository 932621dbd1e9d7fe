"""Many regular expressions matched against many texts, without trying each on each.

Most patterns require some literal text, their needle, and are only looked at
for texts that hold it.  A pattern without special characters is its own needle
and has then matched; of others it is three characters, and they are tried.
Patterns are Python's, matched anywhere in a text, with case folded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleflow.session import ensure_checkpoint_dir, python_parallelism

#: Characters that needles are made of.  Each has one upper case at most, once ``fold`` is applied.
KEY_CHARACTERS = "a-z0-9 à-öø-ÿ"
KEY = re.compile(f"[{KEY_CHARACTERS}]{{3}}")
#: A folded pattern that matches its own text only.  Longer ones are found by a part of them.
PLAIN = re.compile(f"[{KEY_CHARACTERS}]{{1,40}}")
#: Letters that Python takes as another letter's case besides the usual pairs.
_OTHER_CASES = str.maketrans("\u0130\u0131\u017f\u212a", "iisk")
#: An escape, a character class, or one character, with what says how often it occurs.
_ATOM = re.compile(r"(?s)(\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|.)([*?+]|\{[^}]*\})?\??")
#: Patterns that one task holds at a time.
BLOCK = 20_000
#: Groups of texts for each task, so that tasks get similar shares.
TASK_GROUPS = 8
#: Texts whose matches a worker remembers, as many texts occur often.
KNOWN_TEXTS = 100_000


def fold(text: str) -> str:
    """Lower case, with the same letter for all that match each other when case is ignored."""
    return text.lower() if text.isascii() else text.translate(_OTHER_CASES).lower()


def pattern_key(pattern: str) -> str | None:
    """Three characters, case folded, that every match of ``pattern`` holds; None if none is sure."""
    if "|" in pattern or "(" in pattern:
        return None
    runs = [""]
    for atom, times in _ATOM.findall(pattern):
        plain = len(atom) == 1 and atom not in ".^$"
        if plain and (not times or times == "+"):
            runs[-1] += atom
        if not plain or times:
            runs.append("")
    keys = [key for run in runs for key in (fold(run)[i:i + 3] for i in range(len(run) - 2)) if KEY.fullmatch(key)]
    # Rare characters make rare keys: a space or a vowel is worth less.
    return min(keys, key=lambda key: (sum(c in " aeiou" for c in key), key), default=None)


def _is_valid(pattern: str | None) -> bool:
    try:
        _compiled(pattern)
    except (re.error, TypeError, OverflowError):
        return False
    return True


@lru_cache(10_000)
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE)


def _longest_of(words: list[str]) -> str:
    """A pattern for the longest of the different ``words`` that a text begins with; beginnings are shared."""
    rest = defaultdict(list)
    for word in filter(None, words):
        rest[word[0]].append(word[1:])
    branches = "|".join(first + _longest_of(more) for first, more in rest.items())
    return f"(?:{branches}){'?' if '' in words else ''}" if len(rest) > 1 or "" in words and rest else branches


@lru_cache(1)
def matcher(patterns: tuple[str, ...]) -> Callable[[str], frozenset[str]]:
    """A function that returns those of the valid ``patterns`` that match a text."""
    same, tried, always = defaultdict(list), defaultdict(list), []
    for pattern in patterns:
        if PLAIN.fullmatch(fold(pattern)):
            same[fold(pattern)].append(pattern)
        elif key := pattern_key(pattern):
            tried[key].append(pattern)
        else:
            always.append(pattern)
    needles = same.keys() | tried.keys()
    # A text that holds a needle also holds those that the needle begins with.
    begins = {needle: [needle[:i] for i in range(1, len(needle) + 1) if needle[:i] in needles] for needle in needles}
    matched = {needle: [p for n in begins[needle] for p in same.get(n, ())] for needle in needles}
    to_try = {needle: [p for n in begins[needle] for p in tried.get(n, ())] for needle in needles}
    find_needles = re.compile(f"(?=({_longest_of(list(needles))}))").findall if needles else lambda text: []

    @lru_cache(KNOWN_TEXTS)
    def matches(text: str) -> frozenset[str]:
        found, candidates = [], [*always]
        for needle in find_needles(fold(text)):
            found += matched[needle]
            candidates += to_try[needle]
        return frozenset(found + [p for p in candidates if _compiled(p).search(text)])

    return matches


def read_patterns(terms: DataFrame) -> DataFrame:
    """``terms`` (term) with ``valid``; NULL is not valid."""
    ensure_checkpoint_dir(terms.sparkSession)

    def read(batches):
        for pdf in batches:
            yield pd.DataFrame({"term": pdf["term"], "valid": [_is_valid(term) for term in pdf["term"]]})

    return terms.mapInPandas(read, "term string, valid boolean")


def find_matches(texts: DataFrame, patterns: DataFrame, block: int = BLOCK) -> DataFrame:
    """(s, terms): the valid patterns that match any text of each subject in ``texts`` (s, text).

    ``patterns`` comes from ``read_patterns`` and should be stored.  All texts of a
    subject meet all patterns in one task.  More than ``block`` patterns are taken in
    several blocks; a subject then has a row for each, with different terms.
    """
    valid = patterns.where("valid")
    blocks = valid.count() // block + 1
    tasks = python_parallelism(texts)
    groups = tasks * TASK_GROUPS

    def group(part: Column, number: Column) -> Column:
        return (part * blocks + number).cast("long").alias("group")

    numbers = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = (texts.withColumn("number", numbers)
            .select(group(F.pmod(F.xxhash64("s"), F.lit(groups)), F.col("number")), "s", "text"))
    packed = valid.groupBy(F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("number")).agg(F.collect_list("term").alias("terms"))
    right = packed.crossJoin(texts.sparkSession.range(groups)).select(group(F.col("id"), F.col("number")), "terms")
    schema = pa.schema([("s", pa.string()), ("terms", pa.list_(pa.string()))])

    def search(texts: pa.Table, patterns: pa.Table) -> pa.Table:
        found = defaultdict(set)
        for terms in patterns["terms"].to_pylist():
            matches = matcher(tuple(terms))
            for s, text in zip(texts["s"].to_numpy(), texts["text"].to_numpy()):
                found[s] |= matches(text)
        rows = {s: list(terms) for s, terms in found.items() if terms}
        return pa.table([list(rows), list(rows.values())], schema=schema)

    return (left.repartition(tasks, "group").groupBy("group").cogroup(right.repartition(tasks, "group").groupBy("group"))
            .applyInArrow(search, "s string, terms array<string>"))
