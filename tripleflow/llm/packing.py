"""Pack tokenised documents into fixed windows, in tiers of several context sizes."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Window lengths, longest first; each is twice the next.
TIERS = (2048, 1024, 512, 256)
#: Tokens that one task packs together; memory stays bounded and padding below 0.05 %.
POOL_TOKENS = 1 << 22
#: Distinct chunks of text that a worker remembers with their tokens, about 250 bytes each.
CACHE_CHUNKS = 400_000
#: As many of them stay in a worker between tasks, beside what other steps need there.
KEPT_CHUNKS = 100_000
#: Pieces that leave a worker at once, each of at most a window.
_PIECES = 2000
#: Texts encoded at once.
_TEXTS = 256
#: Tokens of one step group: sequences of all tiers are dealt so that groups cost the same.
STEP_TOKENS = 64 * 2048

#: A word of precomposed Latin letters and the marks behind it tokenise alone.
_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]*")
_MARKS = ".,!?;:#$%&*|"
#: Characters at which str.split() cuts, but the tokenizer does not.
_CONTROL = re.compile("[\x1c-\x1f]")
_encoders: dict[str, "TextEncoder"] = {}


def _id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Token ids of whole texts, each distinct chunk between white space encoded once.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its chunks in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # The model knows letters beyond ASCII by their bytes, each spelled as a character.
        self.letters = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        self.chunks: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        return _id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        """One lower-case word or run of marks: the model alone decides."""
        known = self.parts.get(part)
        if known is None:
            spelled = part if part.isascii() else part.translate(self.letters)
            known = self.parts[part] = _id_bytes([token.id for token in self.model.tokenize(spelled)])
        return known

    def _learn(self, chunks: set[str]) -> None:
        for chunk in chunks:
            word = chunk.rstrip(_MARKS)
            if not (word.isalpha() and word.isascii() or _WORD.fullmatch(word)):
                self.chunks[chunk] = self._direct(chunk)
                continue
            ids = self._part(word.lower()) if word else b""
            self.chunks[chunk] = ids + self._part(chunk[len(word):]) if len(word) < len(chunk) else ids

    def forget(self, most: int) -> None:
        """Start over if more than ``most`` chunks are remembered."""
        if len(self.chunks) > most:
            self.chunks, self.parts = {}, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [None if _CONTROL.search(text) else text.split() for text in texts]
        self.forget(CACHE_CHUNKS)
        known = self.chunks
        self._learn(set().union(*filter(None, split)).difference(known))
        return [self._direct(text) if chunks is None else b"".join(map(known.__getitem__, chunks))
                for text, chunks in zip(texts, split)]


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


class _Rests:
    """Documents' rests by length, with the largest that fits a gap found in one step."""

    def __init__(self):
        self.by_length: dict[int, list] = {}
        self.mask = 0

    def add(self, length: int, piece) -> None:
        self.by_length.setdefault(length, []).append(piece)
        self.mask |= 1 << length

    def take(self, most: int):
        """(length, piece) of the longest rest of at most ``most`` tokens, or None."""
        fits = self.mask & ((2 << most) - 1)
        if not fits:
            return None
        length = fits.bit_length() - 1
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.mask ^= 1 << length
        return length, piece


def pack_lengths(lengths: list[int]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (tier, pieces) for documents of these lengths; a piece is (document, start, length).

    Whole windows of the longest tier are cut off long documents.  A rest goes
    to the shortest tier that holds it.  Tiers are packed from the longest:
    each window takes rests of its own tier, fills its gap with the longest
    shorter rests that fit and, where none does, with the front of one that is
    cut.  So all windows are full but the last.
    """
    rests = _Rests()
    longest = TIERS[0]
    for at, length in enumerate(lengths):
        whole = length // longest * longest
        for start in range(0, whole, longest):
            yield longest, [(at, start, longest)]
        if length > whole:
            rests.add(length - whole, (at, whole))
    while rests.mask:
        top = rests.mask.bit_length() - 1
        tier = min(t for t in TIERS if t >= top)
        pieces, gap = [], tier
        while gap and rests.mask:
            found = rests.take(gap)
            if found is None:  # only longer rests are left: cut the shortest
                length = (rests.mask & -rests.mask).bit_length() - 1
                _, (at, start) = rests.take(length)
                pieces.append((at, start, gap))
                rests.add(length - gap, (at, start + gap))
                gap = 0
            else:
                length, (at, start) = found
                pieces.append((at, start, length))
                gap -= length
        yield tier, pieces


def _packer(path: str, end_token: int):
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("token_bytes", pa.binary()), ("doc_tokens", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64()),
                        ("window", pa.int32()), ("step_group", pa.int64())])
    end = np.array([end_token], "<u4").tobytes()

    def flush(ids, tokens, first):
        windows = list(pack_lengths([len(t) // 4 for t in tokens]))
        groups = max(1, sum(tier for tier, _ in windows) // STEP_TOKENS)
        order = sorted(range(len(windows)), key=lambda w: -windows[w][0])
        rows = []
        for rank, w in enumerate(order):
            turn, place = divmod(rank, groups)
            group = place if turn % 2 == 0 else groups - 1 - place
            offset = 0
            for at, start, length in windows[w][1]:
                rows.append((ids[at], start, length, tokens[at][4 * start:4 * (start + length)],
                             len(tokens[at]) // 4, first + w, offset, windows[w][0], first + group))
                offset += length
            if len(rows) >= _PIECES or rank == len(order) - 1:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []

    def pack(batches):
        own_encoder = encoder(path)
        first = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                some = batch.slice(at, _TEXTS)
                own = [t + end for t in own_encoder.encode([t or "" for t in some.column(1).to_pylist()])]
                ids += some.column(0).to_pylist()
                tokens += own
                held += sum(map(len, own)) // 4
                if held >= POOL_TOKENS:
                    yield from flush(ids, tokens, first)
                    first += held
                    ids, tokens, held = [], [], 0
        own_encoder.forget(KEPT_CHUNKS)
        if ids:
            yield from flush(ids, tokens, first)

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text", end_token: int = 1) -> DataFrame:
    """Tokenise whole texts and pack them into windows of 2048, 1024, 512 and 256 tokens.

    Returns one row per piece of a document: (id, start, length, token_bytes,
    doc_tokens, sequence_id, offset, window, step_group).  ``token_bytes`` holds
    the ids as little-endian unsigned 32-bit integers, ``window`` the sequence's
    context size, and sequences of one ``step_group`` make training steps of
    nearly equal cost.  Each document ends with ``end_token``; a null or empty
    text is that token alone, and repeated rows are packed each by itself.

    Each task packs its own documents, a bounded pool at a time, so no shuffle
    and no hot key arise; one sequence per pool may need padding.
    ``tokenizer_file`` must be readable on every executor.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _packer(tokenizer_file, end_token),
        "id long, start long, length long, token_bytes binary, doc_tokens long, "
        "sequence_id long, offset long, window int, step_group long").withColumnRenamed("id", id_column)
