"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation gives a signature two values, the smallest and the largest
hash of the set, so half the hash evaluations yield the same number of
independent agreements.  Bands of these values name buckets; documents that
share a bucket are candidates, and every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import (
    mix, restrict, shingle_hashes, stored, text_slices, word_hashes, word_spans)
from tripleflow.llm.components import connected_components

#: 32 bands of three permutations: two sets of similarity 0.8 share no band once in 17,000 times.
BANDS = 32
PERMUTATIONS_PER_BAND = 3
#: Shingles hashed at once; longer sets are folded piece by piece.
_PIECE = 1 << 10
#: Centres of a bucket that gather the copies its first centre has missed.
MORE_CENTRES = 16
#: Hashes that one Arrow batch of sets holds before it is sent.
_HELD_HASHES = 1 << 20
#: A sketch keeps this many bits of each signature value, packed into 64-bit integers.
_SKETCH_BITS = 4
_SKETCH_LONGS = 2 * BANDS * PERMUTATIONS_PER_BAND * _SKETCH_BITS // 64
#: Standard deviations that a sketch may differ by more than two sets of the least similarity do.
SKETCH_MARGIN = 5
#: Cells over which a set's hashes are counted; whether each count is odd makes up its parity bits.
_PARITY_CELLS = 1 << 10


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(column):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingle_hashes(words[a:b], size))


def parity(own: np.ndarray) -> np.ndarray:
    """One bit for each cell of the hash range, set if it holds an odd number of the hashes.

    Two sets differ in no more bits than they have hashes that the other lacks.
    """
    cells = (own // np.uint64((1 << 64) // _PARITY_CELLS)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=_PARITY_CELLS) & 1 != 0).view(np.int64)


def _signer(size: int):
    rng = np.random.default_rng(7)
    count = BANDS * PERMUTATIONS_PER_BAND
    factor = rng.integers(0, 1 << 63, (count, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 1 << 63, (count, 1), np.uint64)

    room = np.empty((count, _PIECE), np.uint64)

    def bands(own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = high = None
        for at in range(0, len(own), _PIECE):
            piece = own[at:at + _PIECE]
            hashed = np.multiply(piece, factor, out=room[:, :len(piece)])
            hashed += shift
            a, b = hashed.min(axis=1), hashed.max(axis=1)
            low, high = (a, b) if low is None else (np.minimum(low, a), np.maximum(high, b))
        key = np.arange(BANDS, dtype=np.uint64)
        for value in np.concatenate([low.reshape(BANDS, -1), high.reshape(BANDS, -1)], axis=1).T:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + value)
        bits = (mix(np.concatenate([low, high])) & np.uint64(15)).astype(np.uint8)
        return key.view(np.int64), (bits[::2] | bits[1::2] << 4).view(np.int64)

    def sign(batches):
        for batch in batches:
            counts, digests, keys, sketches, parities = [], [], [], [], []
            for own in _sets(batch.column(1), size):
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                key, sketch = bands(own) if len(own) else (None, None)
                keys.append(key)
                sketches.append(sketch)
                parities.append(parity(own) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                 pa.array(parities, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "bands", "sketch", "parity"])

    return sign


def _set_writer(size: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def write(batches):
        for batch in batches:
            ids, sets, held = [], [], 0
            for id_, own in zip(batch.column(0).to_pylist(), _sets(batch.column(1), size)):
                ids.append(id_)
                sets.append(own.view(np.int64))
                held += len(own)
                if held >= _HELD_HASHES:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(sets, schema[1].type)], schema=schema)
                    ids, sets, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, schema[1].type)], schema=schema)

    return write


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) of a bucket's member and centre whose set sizes allow the similarity."""
    return (members.where("id <> centre.id and "
                          f"least(n, centre.n) * 100 >= greatest(n, centre.n) * {percent}")
            .select(F.greatest("id", "centre.id").alias("u"), F.least("id", "centre.id").alias("v")).distinct())


def _differing(a: str, b: str, longs: int) -> Column:
    """How many bits of two arrays of ``longs`` 64-bit integers differ."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(longs)), F.lit(0))


def _near_enough(member: str, centre: str, percent: int) -> Column:
    """Whether the parity bits of two sets let them reach the similarity; no similar pair fails this."""
    apart = _differing(f"{member}parity", f"{centre}parity", _PARITY_CELLS // 64)
    return apart * (100 + percent) <= (F.col(f"{member}n") + F.col(f"{centre}n")) * (100 - percent)


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sketches let their sets reach the similarity.

    Signature values agree as often as the sets are similar; where they do not, half of the bits differ.
    """
    values, apart = 2 * BANDS * PERMUTATIONS_PER_BAND, 1 - percent / 100
    mean = apart * _SKETCH_BITS / 2
    spread = apart * _SKETCH_BITS * (_SKETCH_BITS + 1) / 4 - mean ** 2
    return _differing(a, b, _SKETCH_LONGS) <= values * mean + SKETCH_MARGIN * (values * spread) ** 0.5


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose shingle sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v"))
    shared = F.size(F.array_intersect("a", "b"))
    return (both.select("u", "v", (F.size("a") + F.size("b")).alias("sizes"), shared.alias("shared"))
            .where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent)
            .select("u", "v"))


def _open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members, with their components, of the buckets that still hold several components."""
    placed = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    buckets = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(buckets.select("bucket"), "bucket")


def _common(sets: DataFrame) -> DataFrame:
    """How many shingles of each set occur in any other one: no two sets can share more."""
    lone = (sets.select("id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("sets")).where("sets = 1")
            .groupBy("id").agg(F.count("*").alias("lone")))
    return sets.join(lone, "id", "left").select(
        "id", (F.size("shingles") - F.coalesce("lone", F.lit(0))).alias("common"))


def _centre() -> Column:
    return F.struct("id", "n", "component", "common", "sketch", "parity")


def _some_centres(live: DataFrame) -> DataFrame:
    """Up to MORE_CENTRES members of each bucket."""
    parts = live.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(MORE_CENTRES)).alias("part"))
    return parts.agg(F.min(_centre()).alias("centre")).select("bucket", "centre")


def _outside_largest(live: DataFrame) -> DataFrame:
    """The members outside their bucket's largest component; any two components have one of them."""
    largest = (live.groupBy("bucket", "component").agg(F.count("*").alias("members"))
               .groupBy("bucket").agg(F.max_by("component", F.struct("members", "component")).alias("largest")))
    return live.join(largest, "bucket").where("component <> largest").select("bucket", _centre().alias("centre"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns (id, n_shingles, component_id, kept), one row per input row;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document with that id.  Words end at ASCII white space and A-Z count as
    a-z.  A text without words, or null, has an empty set and links with nothing.
    A row whose id is null stands alone, with a null component, and is kept.
    Rows that share an id count as one document.

    Equal sets are reduced to one representative before any comparison.  In a
    bucket, one centre is compared with all members, then a few more centres with those in
    other components, and last every member outside the largest component with all others.
    So no pair of components stays uncompared, while a bucket of near copies costs little more
    than one comparison per member.  After the first centre, sets are compared only if they have enough
    shingles that occur in other sets too, parity bits that differ in no more places than those of
    similar sets can, and signatures that agree about as often as those of similar sets do; a link
    fails the last of these once in millions, and never the others.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signer(shingle_words),
        "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>, parity array<long>"), "signatures")
    named = signed.where("id is not null and digest is not null")
    classes = stored(named.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"), F.first("parity").alias("parity")), "set-classes")
    buckets = classes.select("id", "n", F.explode("bands").alias("bucket"))
    first = buckets.groupBy("bucket").agg(
        F.min(F.struct("id", "n")).alias("centre"), F.max("id").alias("high")).where("centre.id < high")
    members = stored(buckets.join(first.select("bucket", "centre"), "bucket"), "bucket-members")
    sets = stored(restrict(texts, members.select("id").distinct(), "id").mapInArrow(
        _set_writer(shingle_words), "id long, shingles array<long>"), "shingle-sets")

    links = stored(_confirmed(_candidates(members, percent), sets, percent), "links")
    labels = stored(connected_components(links), "components")
    live = stored(_open(members.where("id <> centre.id").drop("centre"), labels), "open-members")
    held = _common(restrict(sets, live.select("id").distinct(), "id"))
    live = live.join(stored(held.join(classes.select("id", "sketch", "parity"), "id"), "common-counts"), "id")
    for choose in (_some_centres, _outside_largest):
        apart = live.join(choose(live), "bucket").where(
            "component <> centre.component and "
            f"least(common, centre.common) * {100 + percent} >= (n + centre.n) * {percent}").where(
            _near_enough("", "centre.", percent) & _alike("sketch", "centre.sketch", percent))
        links = stored(_confirmed(_candidates(apart, percent), sets, percent), "links")
        if not links.isEmpty():
            known = labels.select(F.col("node").alias("u"), F.col("component").alias("v"))
            labels = stored(connected_components(links.union(known)), "components")
        if choose is _some_centres:
            live = stored(_open(live.drop("component"), labels), "open-members")

    roots = classes.join(labels, F.col("id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "id").alias("component_id"))
    linked = named.select("id", "n_shingles", "digest").join(roots, "digest").drop("digest")
    alone = signed.where("id is null or digest is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    out = linked.select("id", "n_shingles", "component_id").union(alone)
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
