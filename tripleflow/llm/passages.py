"""Passages that several documents share, by compact windows over min-hashed runs of words.

All subsequences of at least WINDOW runs that share their smallest hash form one
compact window, a node of the text's Cartesian tree, so a few windows stand for every
passage.  Texts that have a window's centre in common are compared word by word around
it, across edits, and what is similar over 50 words is a passage.

A centre that many texts have may stand for several passages.  Where it led to none, the
windows of 50 words around it are grouped again, now by their minima under several
hashes: the intervals in which each minimum holds are joined, and texts meet only
where they agree in all of a signature's minima.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleflow.llm.batches import mix, restrict, shingle_hashes, stored, text_slices, word_hashes, word_spans

#: Similarity is the share of common runs of so many words, at least 0.8.
SHINGLE = 5
#: Words of a centre, and shortest window in centres.  Passages of LEAST_WORDS that are similar
#: enough have 24 words in a row in common, and any 24 words have a centre.
ANCHOR = 12
WINDOW = 13
LEAST_WORDS = 50
#: Words between two equal runs that may differ.  Wider gaps leave a passage on one side or none at all.
GAP = 10
#: Minima in each signature of LEAST_WORDS words.  Few of them survive edits, many tell a passage
#: from texts that have only parts of it.
SIGNATURES = (2, 4, 8)
#: A centre in so many places is compared with all texts that have it, and needs no signatures.
FEW_PLACES = 3
#: Common shingles that make LEAST_WORDS words 0.8 similar.
LEAST_SHARED = -(-8 * (LEAST_WORDS - SHINGLE + 1) // 9)


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each run of ``width`` values stands, along the last axis."""
    low = np.uint64((1 << 24) - 1)  # places are packed modulo 2**24; the run's start tells the rest
    packed = values & ~low | np.arange(values.shape[-1], dtype=np.uint64) & low
    span = 1
    while 2 * span <= width:
        packed = np.minimum(packed[..., :-span], packed[..., span:])
        span *= 2
    if width > span:
        packed = np.minimum(packed[..., :span - width], packed[..., width - span:])
    starts = np.arange(packed.shape[-1])
    return starts + ((packed & low).astype(np.int64) - starts & int(low))


def signatures(words: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the LEAST_WORDS windows that hold one of the centres, each with the place of a common shingle."""
    windows = len(words) - LEAST_WORDS + 1
    if windows < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    cover = np.zeros(windows + 1, np.int64)
    np.add.at(cover, np.clip(centres + ANCHOR - LEAST_WORDS, 0, windows), 1)
    np.add.at(cover, np.clip(centres + 1, 0, windows), -1)
    wanted = np.cumsum(cover[:-1]) > 0
    shingles = shingle_hashes(words, SHINGLE)
    keys, places = [], []
    for hashes in SIGNATURES:
        seeds = mix(np.arange(1, hashes + 1, dtype=np.uint64) + np.uint64(hashes << 8))
        minima = smallest_places(mix(shingles ^ seeds[:, None]), LEAST_WORDS - SHINGLE + 1)
        new = np.ones(windows, bool)  # the intervals of all hashes, cut where any of them ends
        new[1:] = (minima[:, 1:] != minima[:, :-1]).any(axis=0) | ~wanted[:-1]
        minima = minima[:, new & wanted]
        key = np.full(minima.shape[1], hashes, np.uint64)
        for place in minima:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + shingles[place])
        keys.append(key)
        places.append(minima[0])
    return np.concatenate(keys), np.concatenate(places)


def _coded(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        yield from (words[a:b] for a, b in zip(first[:-1], first[1:]))


def _write_centres(batches):
    for batch in batches:
        ids, places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for number, words in zip(batch.column(0).to_pylist(), _coded(batch.column(1))):
            if len(words) >= ANCHOR + WINDOW - 1:
                hashes = shingle_hashes(words, ANCHOR)
                place = np.unique(smallest_places(hashes, WINDOW))
                ids.append(np.full(len(place), number))
                places.append(place.astype(np.int32))
                keys.append(hashes[place].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(places))],
            ["key", "id", "start"])


def _write_signatures(batches):
    for batch in batches:
        ids, places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for number, words, centres in zip(*(column.to_pylist() for column in batch.columns)):
            key, place = signatures(np.frombuffer(words, "<u4").astype(np.uint64), np.array(centres, np.int64))
            ids.append(np.full(len(place), number))
            places.append(place.astype(np.int32))
            keys.append(key.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids)), pa.array(np.concatenate(places))],
            ["key", "id", "start"])


def _write_words(batches):
    for batch in batches:
        words = [w.astype("<u4").tobytes() for w in _coded(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], ["id", "words"])


def _equal(a: bytes, b: bytes, i: int, j: int) -> int:
    """How many words from place i in a and place j in b on are equal; a word has four bytes."""
    i, j = 4 * i, 4 * j
    at, step, most = 0, 64, min(len(a) - i, len(b) - j)
    while at < most and a[i + at:i + at + step] == b[j + at:j + at + step]:
        at, step = at + step, 2 * step
    while at < most and step > 4:
        step //= 2
        if a[i + at:i + at + step] == b[j + at:j + at + step]:
            at += step
    return min(at, most) // 4


def _equal_runs(a: bytes, b: bytes, i: int, j: int) -> list[tuple[int, int, int]]:
    """(place in a, place in b, words) of equal runs from the places i and j on, each within GAP of the last."""
    size, reach = 4 * SHINGLE, 4 * (GAP + SHINGLE)
    out = []
    while True:
        if count := _equal(a, b, i, j):
            out.append((i, j, count))
        i, j = i + count, j + count
        near, other = a[4 * i:4 * i + reach], b[4 * j:4 * j + reach]
        if len(near) < size or len(other) < size:
            return out
        places = {other[y:y + size]: y for y in range(len(other) - size & -4, -1, -4)}
        steps = [(max(x, y), x, y) for x in range(0, len(near) - size + 1, 4)
                 if (y := places.get(near[x:x + size])) is not None]
        if not steps:
            return out
        _, x, y = min(steps)
        i, j = i + x // 4, j + y // 4


def similar_parts(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end) in a and in b of the passages around the anchors, places where both have equal words."""
    found: list[tuple[int, int, int, int]] = []
    seen: dict[int, list[tuple[int, int]]] = {}
    here, there = a.astype("<u4").tobytes(), b.astype("<u4").tobytes()
    back, back_there = a[::-1].astype("<u4").tobytes(), b[::-1].astype("<u4").tobytes()
    for x, y in sorted(anchors):
        for start, end in seen.get(x - y, ()):
            if start <= x < end:
                break
        else:
            if here[4 * x:4 * (x + SHINGLE)] != there[4 * y:4 * (y + SHINGLE)]:
                continue
            runs = [(len(a) - i - n, len(b) - j - n, n)
                    for i, j, n in reversed(_equal_runs(back, back_there, len(a) - x, len(b) - y))]
            after = _equal_runs(here, there, x, y)
            if runs and runs[-1][0] + runs[-1][2] == x and runs[-1][1] + runs[-1][2] == y:
                i, j, n = runs.pop()
                after[0] = (i, j, n + after[0][2])
            runs += after
            for i, j, n in runs:
                seen.setdefault(i - j, []).append((i, i + n))
            if sum(max(n - SHINGLE + 1, 0) for _, _, n in runs) >= LEAST_SHARED:
                found += _passages(runs)
    return found


def _passages(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The longest stretches of runs with 9 * shared >= 4 * (shingles of a + shingles of b)."""
    if len(runs) == 1:
        (i, j, n), = runs
        return [(i, i + n, j, j + n)]
    i, j, n = np.array(runs, np.int64).T
    shared = np.concatenate([[0], np.cumsum(np.maximum(n - SHINGLE + 1, 0))])
    opens = 9 * shared[:-1] - 4 * (i + j)
    closes = 9 * shared[1:] - 4 * (i + j + 2 * n - 2 * (SHINGLE - 1))
    best = np.maximum.accumulate(closes[::-1])[::-1]
    last = np.searchsorted(-best, -opens, side="right") - 1
    found, done = [], -1
    for p, q in enumerate(last.tolist()):
        if q > done and q >= p and shared[q + 1] - shared[p] >= LEAST_SHARED:
            found.append((int(i[p]), int(i[q] + n[q]), int(j[p]), int(j[q] + n[q])))
            done = q
    return found


def _compare(batches):
    for batch in batches:
        rows = []
        anchors = batch.column("anchors")
        ends = anchors.value_lengths().to_numpy().cumsum().tolist()
        starts, places = (column.to_pylist() for column in anchors.flatten().flatten())
        at = 0
        for own, other, words, other_words, end in zip(
                *(batch.column(name).to_pylist() for name in ("id", "other", "words", "other_words")), ends):
            a, b = np.frombuffer(words, "<u4"), np.frombuffer(other_words, "<u4")
            for start, stop, other_start, other_stop in similar_parts(a, b, list(zip(starts[at:end], places[at:end]))):
                rows += [(own, start, stop, own), (other, other_start, other_stop, own)]
            at = end
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64()))],
            ["id", "start", "end", "first_id"])


def _first_and_last(places: DataFrame) -> DataFrame:
    """The smallest and the largest place of each key that several documents have, and how many places it has."""
    place = F.struct("id", "start")
    return places.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("places")
                                     ).where("low.id < high.id")


def _pairs(places: DataFrame, shared: DataFrame) -> DataFrame:
    """Documents to compare, (id, other, anchors): those of each key with its first and its last one."""
    both = F.array_sort(F.array(F.struct("id", "start"), "other"))  # a pair is compared once, from its smaller id
    return stored(
        places.join(shared, "key").select("id", "start", F.explode(F.array("low", "high")).alias("other"))
        .where("id <> other.id").select(both[0].alias("a"), both[1].alias("b"))
        .groupBy(F.col("a.id").alias("id"), F.col("b.id").alias("other"))
        .agg(F.collect_set(F.struct("a.start", F.col("b.start").alias("place"))).alias("anchors")), "passage-pairs")


def _compared(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The passages that the pairs share, (id, start, end, first_id), one row for each place."""
    return (pairs.join(words, "id").join(words.select(F.col("id").alias("other"), F.col("words").alias("other_words")), "other")
            .mapInArrow(_compare, "id long, start int, end int, first_id long")
            .groupBy("id", "start", "end").agg(F.min("first_id").alias("first_id")))


def _joined(found: DataFrame) -> DataFrame:
    """``found`` with passages that overlap made one."""
    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("new", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(order)).groupBy("id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
            .select("id", "start", "end", "first_id"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that other documents have too: (id, start, end, first_id).

    Two passages are the same if their runs of five words are at least 0.8 similar, so
    one of 50 words may have a changed word, or a few at its ends.  Positions are words,
    end exclusive, of what recurs; passages that overlap are listed as one.
    ``first_id`` is the smallest id among the documents compared; in that document the
    passage is listed with its own id.  Words end at ASCII white space, and A-Z count as
    a-z.  Null, empty and short texts and rows with a null id have no passages, an empty
    table gives no rows, other columns are ignored, and texts may have any length.  Rows
    that share an id count as one document.

    Of the documents that have a centre or a signature, each is compared with those of the
    smallest and the largest id, so a passage in a million documents costs a few
    comparisons for each.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
                        ).where("id is not null")
    centres = stored(texts.mapInArrow(_write_centres, "key long, id long, start int"), "passage-centres")
    shared = _first_and_last(centres)
    pairs = _pairs(centres, shared)
    ids = pairs.select("id").union(pairs.select("other")).distinct()
    words = stored(restrict(texts, ids, "id").mapInArrow(_write_words, "id long, words binary"), "passage-words")
    found = stored(_compared(pairs, words), "passages-by-centre")

    covered = _joined(found).select(F.col("id").alias("own"), F.col("start").alias("first"), "end")
    unexplained = (centres.join(shared.where(F.col("places") > FEW_PLACES).select("key"), "key", "left_semi")
                   .join(covered, (F.col("id") == F.col("own")) & (F.col("start") >= F.col("first"))
                         & (F.col("start") + ANCHOR <= F.col("end")), "left_anti")
                   .groupBy("id").agg(F.collect_set("start").alias("centres")))
    signed = stored(words.join(unexplained, "id").select("id", "words", "centres")
                    .mapInArrow(_write_signatures, "key long, id long, start int"), "passage-signatures")
    more = _compared(_pairs(signed, _first_and_last(signed)), words)
    return _joined(found.union(more).groupBy("id", "start", "end").agg(F.min("first_id").alias("first_id"))
                   ).withColumnRenamed("id", id_column)
