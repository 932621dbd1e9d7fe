"""Find benchmark passages in documents by counting shared character q-grams.

By the q-gram lemma, a passage of m characters that is found with at most e
edits shares m - q + 1 - e * q of its q-grams with the text, all near one diagonal.
Regions that reach that count are aligned; all others cannot match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import mix, restrict

Q = 8
#: Edits allowed for each hundred characters of a passage.
EDITS_PERCENT = 8
#: Passages shorter than this are too common to prove a leak.
LEAST_CHARS = 32
#: Characters of passages that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
_TEXT_CHARS = 1 << 20
_FILTER_BITS = 22
#: Texts searched at once.
_TEXTS = 256


def _codes(text: str) -> np.ndarray:
    lower = text.replace("\u0130", "i").lower()  # the only character whose lower case is longer
    return np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on."""
    out = codes.astype(np.uint64)
    step = 1
    while step < Q:
        out = out[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64)) + out[step:]
        step *= 2
    return mix(out)


def align(passage: np.ndarray, region: np.ndarray, edits: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of the passage in the region, within the budget.

    The passage may start at any character of the region, so each cell of the
    alignment also carries the start it came from.
    """
    exact = region.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % 4 == 0:
        return 0, exact // 4, exact // 4 + len(passage)
    width = len(region) + 1
    cost, start, steps = np.zeros(width, np.int64), np.arange(width), np.arange(width)
    for i, char in enumerate(passage, 1):
        down, across = cost + 1, np.empty(width, np.int64)
        across[0], across[1:] = i, cost[:-1] + (region != char)
        own = np.minimum(down, across)
        source = np.where(across <= down, np.concatenate([[0], start[:-1]]), start)
        packed = (own - steps) * width + np.arange(width)  # the best cell to the left reaches here by insertions
        best = np.minimum.accumulate(packed)
        origin = best % width
        cost, start = own[origin] + steps - origin, source[origin]
        if cost.min() > edits:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class PassageIndex:
    """The q-grams of a block of passages, with the places where each occurs."""

    def __init__(self, passages: list[tuple[int, str]]):
        self.ids = [i for i, _ in passages]
        self.codes = [_codes(t) for _, t in passages]
        lengths = np.array([len(c) for c in self.codes])
        self.edits = lengths * EDITS_PERCENT // 100
        self.least = np.maximum(lengths - Q + 1 - self.edits * Q, 1)
        self.band = self.edits + 1
        grams = [_grams(c) for c in self.codes]
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def _regions(self, grams: np.ndarray, offset: int) -> set[tuple[int, int]]:
        """(passage, band start) where enough q-grams share a band of diagonals."""
        hits = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.grams, grams[hits]), len(self.grams) - 1)
        real = self.grams[at] == grams[hits]
        hits, at = hits[real], at[real]
        if not len(hits):
            return set()
        many = self.count[at]
        rows = np.repeat(self.first[at], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        item = self.item[rows]
        band = self.band[item]
        diagonal = np.repeat(hits, many) - self.place[rows] + offset
        found = set()
        for half in (0, 1):  # bands are two budgets wide and overlap by half
            start = (diagonal + half * band) // (2 * band)
            keys, counts = np.unique(item.astype(np.int64) << 40 | start, return_counts=True)
            full = counts >= self.least[keys >> 40]
            for key in keys[full].tolist():
                i = key >> 40
                found.add((i, (key & ((1 << 40) - 1)) * 2 * int(self.band[i]) - half * int(self.band[i]) - offset))
        return found

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text number, passage id, start, end, edits) for each passage found in the texts.

        The texts are searched as one run of characters, in parts that overlap by
        more than a passage; alignments stay inside the text they fall into.
        """
        own = [_codes(text) for text in texts]
        bounds = np.concatenate([[0], np.cumsum([len(c) for c in own])])
        codes = np.concatenate(own) if own else np.zeros(0, "<u4")
        longest = max(map(len, self.codes))
        found: dict[tuple[int, int, int], tuple[int, int]] = {}
        for base in range(0, max(len(codes), 1), _TEXT_CHARS):
            part = codes[base:base + _TEXT_CHARS + 2 * longest]
            if len(part) < Q:
                continue
            for i, diagonal in self._regions(_grams(part), 4 * longest):
                budget, length = int(self.edits[i]), len(self.codes[i])
                middle = min(max(base + diagonal + budget + length // 2, 0), len(codes) - 1)
                text = int(np.searchsorted(bounds, middle, side="right")) - 1
                low = max(base + diagonal - budget, int(bounds[text]))
                region = codes[low:min(base + diagonal + length + 3 * budget + 2, int(bounds[text + 1]))]
                if hit := align(self.codes[i], region, budget):
                    edits, start, end = hit
                    shift = low - int(bounds[text])
                    key = (text, i, shift + start)
                    found[key] = min(found.get(key, (edits, shift + end)), (edits, shift + end))
        places: list[tuple[int, int, int, int, int]] = []
        for (text, i, start), (edits, end) in sorted(found.items()):
            if places and places[-1][:2] == (text, i) and start < places[-1][3]:  # the same occurrence, aligned twice
                if edits < places[-1][4]:
                    places[-1] = text, i, start, end, edits
            else:
                places.append((text, i, start, end, edits))
        return [(text, self.ids[i], *place) for text, i, *place in places]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id") -> DataFrame:
    """Where benchmark passages occur in documents: (id, item id, start, end, edits).

    Positions are in characters, end exclusive, and upper case counts as lower case.
    Null texts match nothing, and passages under 32 characters are not looked for.
    Repeated passages are found under each of their ids, repeated documents each give
    their own rows.  The passages go to the tasks in blocks of bounded size; a larger
    benchmark takes more passes over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col("text").cast("string").alias("text")
                             ).where(F.char_length("text") >= LEAST_CHARS)
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    schema = "id long, item long, start long, end long, edits long"
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        passages = spark.sparkContext.broadcast([tuple(r) for r in own.collect()])

        def search(batches, passages=passages):
            index = PassageIndex(passages.value)
            for batch in batches:
                ids, rows = batch.column(0).to_pylist(), []
                for at in range(0, len(batch), _TEXTS):
                    some = [text or "" for text in batch.column(1).slice(at, _TEXTS).to_pylist()]
                    rows += [(ids[at + number], *hit) for number, *hit in index.find(some)]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["id", "item", "start", "end", "edits"])

        found = found.union(texts.mapInArrow(search, schema)) if block else texts.mapInArrow(search, schema)
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents without any benchmark passage; rows with a null id are kept."""
    leaked = find_passages(docs, benchmark, id_column).select(id_column).distinct()
    return restrict(docs, leaked, id_column, "left_anti")
