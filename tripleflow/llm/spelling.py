"""Spelling variants: words one edit apart, found by sorting the rotations of all words together."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import stored

#: Maximal runs of Latin letters, with the signs U+00D7 and U+00F7 that lie among them.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Marks a word's end in its rotations; no word may hold it.
END = "\x00"


def document_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, word) for each run of Latin letters in each text, with A-Z in lower case.

    Null and empty texts have none.  Repeated rows count each time.
    """
    word = F.col("word")
    lower = F.when(word.rlike("[A-Z]"), F.translate(word, string.ascii_uppercase, string.ascii_lowercase)).otherwise(word)
    return docs.select(id_column, F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("word")
                       ).select(id_column, lower.alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations, (word, n) with ``rest``, ``gap`` and ``once``.

    The rotation that starts behind character i ends with that character.  What
    stands before it, ``rest``, is a prefix that the word shares with all words
    that have another character at i (``gap`` rows both) and with the word that
    has none there (a row without ``gap``).  Leaving out any character of a run
    of equal ones gives the same word, so only the first of a run is ``once``.
    """
    def cut(before: Column, after: Column) -> Column:
        return F.concat(F.substring("word", after + 1, F.char_length("word")), F.lit(END), F.substring("word", F.lit(1), before))

    at = F.col("at")
    first = (at == 0) | (F.substring("word", at, F.lit(1)) != F.substring("word", at + 1, F.lit(1)))
    whole = F.struct(cut(at, at).alias("rest"), F.lit(False).alias("gap"), F.lit(True).alias("once"))
    gap = F.struct(cut(at, at + 1).alias("rest"), F.lit(True).alias("gap"), first.alias("once"))
    return (words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))
            .select("word", "n", F.inline(F.when(at < F.char_length("word"), F.array(whole, gap)).otherwise(F.array(whole)))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many words are one edit away, and the most frequent of them.

    Rows of one ``rest`` are words that differ at one place only, so a group has
    at most one row for each character of the alphabet and one more, however
    many words there are.  Each pair of near words meets in exactly one group.
    """
    row = F.struct((-F.col("n")).alias("rank"), "word", "gap", "once")
    groups = rotations(words).groupBy("rest").agg(F.array_sort(F.collect_list(row)).alias("rows")).where(F.size("rows") > 1)

    def near(own: Column, other: Column) -> Column:
        return (own["gap"] & other["gap"] & (own["word"] != other["word"])) | ((own["gap"] != other["gap"]) & own["once"] & other["once"])

    found = groups.select("rows", F.explode("rows").alias("own")).select(
        F.col("own.word").alias("word"), F.filter("rows", lambda other: near(F.col("own"), other)).alias("near"))
    return found.where(F.size("near") > 0).groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"), F.min(F.struct(F.col("near")[0]["rank"].alias("rank"), F.col("near")[0]["word"].alias("word"))).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends.  Every round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
    return links.drop("moved")


def group_spellings(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead each word to the more frequent word that it is probably a variant of.

    ``occurrences`` has a column ``word`` and a row for each time a word occurs;
    other columns are not read, and nulls are left out.  Words of at least
    ``min_length`` characters and ``min_count`` occurrences take part.  Two are
    near if one inserted, deleted or replaced character makes them equal.

    Returns (word, form, root, n, n_near, form_n).  ``form`` is the near word with
    the most occurrences, the first in code-point order among equals, if it has
    at least ``ratio`` times as many as the word, else null.  ``root`` is the last
    word of the chain of forms, or the word itself.  An empty table gives no rows.
    """
    words = stored(occurrences.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "spelling-words")
    close = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(close, F.col("best.word")).alias("form"), F.when(close, -F.col("best.rank")).alias("form_n")), "spelling-forms")
    return judged.join(last_forms(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
