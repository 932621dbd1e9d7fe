"""Language identification by compression with one zstandard dictionary per language."""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bound of the training sample: so many texts, and bytes of them, for each language.
SAMPLE_TEXTS = 64
DICTIONARY_BYTES = 100_000
#: A text is compressed in pieces, so that its own earlier words never replace the dictionary.
PIECE_BYTES = 4096
#: By how much the second smallest output must exceed the smallest.
LEAST_MARGIN = 0.005
#: The same for ideal code lengths, which decide where the outputs are too close.  Usual texts in
#: one language exceed it, and most in two stay below.
LEAST_GAIN = 0.5

_LETTER = re.compile(r"[^\W\d_]")


def learn_dictionaries(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language, from at most SAMPLE_TEXTS texts of each.

    Rows without a text or language teach nothing.  The texts are chosen by a hash of
    their id, so the sample does not depend on the table's order or size.
    """
    known = labelled.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
                            F.col(text_column).alias("text")).where("lang is not null and text <> ''")
    order = F.xxhash64("id")
    chosen = (known.groupBy("lang", F.pmod(order, F.lit(SAMPLE_TEXTS)).alias("part"))
              .agg(F.min(F.struct(order.alias("order"), F.col("id"))).alias("first")).select("first.id"))
    texts: dict[str, list[str]] = {}
    for row in known.join(F.broadcast(chosen), "id").select("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    share = DICTIONARY_BYTES // SAMPLE_TEXTS
    out = {}
    for lang, own in texts.items():
        own = sorted(set(own))
        out[lang] = b"\n".join(t.encode()[:max(share, DICTIONARY_BYTES // len(own))] for t in own)[:DICTIONARY_BYTES]
    return out


class LetterModel:
    """Ideal code lengths by the letters that follow each pair of letters in a dictionary.

    They come in fractions of a bit, so they tell languages apart after a few letters,
    where compressed outputs have the same number of bytes.
    """

    def __init__(self, dictionary: bytes):
        text = "  " + dictionary.decode("utf-8", "ignore").lower()
        self.runs = [Counter(text[k:k + size] for k in range(len(text) - size + 1)) for size in (1, 2, 3)]
        self.letters = len(text)

    def bits(self, text: str) -> float:
        """The code length of ``text``."""
        one, two, three = self.runs
        text = f"  {text.lower()} "
        total = 0.0
        for run, times in Counter(text[k:k + 3] for k in range(len(text) - 2)).items():
            share = (one[run[2]] + 1) / (self.letters + 1000)
            share = (two[run[1:]] + share) / (one[run[1]] + 1)
            share = (three[run] + share) / (two[run[:2]] + 1)
            total -= times * log2(share)
        return total


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    The whole text is compressed once per language, and the smallest output names
    the language.  Where outputs are closer than LEAST_MARGIN, the ideal code lengths of
    the text's letters decide.  The score is 0.5 at the least margin to the runner-up,
    and a text below it is between languages and not accepted.  A text so short that a
    single byte exceeds the margin is no evidence of that, so it is always accepted.
    A null text, or one without a letter, is ``und`` with score 0 and is
    not accepted.  With no dictionary every text is ``und``.  Other columns pass
    through, and input columns named like the new ones are replaced.
    """
    new = ["lang_pred", "lang_score", "lang_accepted"]
    docs = docs.drop(*new)
    names = sorted(dictionaries)

    def predict(batches):
        compressors = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            compressors.append(zstandard.ZstdCompressor(
                dict_data=content, write_content_size=False, write_dict_id=False))
        letters: dict[str, LetterModel] = {}
        for batch in batches:
            langs, scores = [], []
            for value in batch.column(text_column):
                text = value.as_py()
                if not text or not names or not _LETTER.search(text):
                    langs.append("und")
                    scores.append(0.0)
                    continue
                data = text.encode()
                pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
                sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for c, name in zip(compressors, names))
                margin = sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else 1.0
                lang, score = sizes[0][1], margin / (margin + LEAST_MARGIN)
                if margin < LEAST_MARGIN:
                    letters = letters or {name: LetterModel(dictionaries[name]) for name in names}
                    lengths = sorted((letters[name].bits(text), name) for name in names)
                    gain = lengths[1][0] / lengths[0][0] - 1
                    lang, score = lengths[0][1], gain / (gain + LEAST_GAIN)
                    if sizes[0][0] * LEAST_MARGIN < 1:
                        score = max(score, 0.5)
                langs.append(lang)
                scores.append(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s >= 0.5 for s in scores], pa.bool_())], [*batch.schema.names, *new])

    schema = docs.withColumns({new[0]: F.lit(""), new[1]: F.lit(0.0), new[2]: F.lit(True)}).schema
    return docs.mapInArrow(predict, schema)
