"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleflow.llm.batches import text_slices

#: SentencePiece's mark for a space.
SPACE = "▁"

#: What a model that squeezes spaces drops at the end of a text.
_BLANK_END = re.compile(f"(?: |{SPACE})*\\Z".encode())
_coders: dict[str, "PieceCoder"] = {}
# The library writes one U+FFFD for each byte that is no part of a character.
codecs.register_error("mark_each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceCoder:
    """Normalises, encodes and decodes as one SentencePiece model does.

    The text is normalised here, so that each normalised byte keeps its source.
    The library then only merges: it gets a copy of the model that normalises
    nothing.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.at_end = proto.trainer_spec.treat_whitespace_as_suffix
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        changes = (sentencepiece.SentencePieceNormalizer(model_proto=model).Decompile()
                   if spec.precompiled_charsmap else [])
        kinds = ModelProto.SentencePiece
        pieces = [(p.piece, p.type) for p in proto.pieces]
        self.use_changes(dict(changes) | {p: p for p, kind in pieces if kind == kinds.USER_DEFINED})

        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.begin, self.end, self.unknown = self.library.bos_id(), self.library.eos_id(), self.library.unk_id()

        self.silent = {i for i, (_, kind) in enumerate(pieces) if kind == kinds.CONTROL}
        self.spaced = {i for i, (piece, kind) in enumerate(pieces) if piece.startswith(SPACE) and kind != kinds.BYTE}
        surface = {kinds.CONTROL: lambda p: b"", kinds.BYTE: lambda p: bytes([int(p[1:-1], 16)]),
                   kinds.UNKNOWN: lambda p: proto.trainer_spec.unk_surface.encode()}
        self.surfaces = pa.array([surface.get(kind, lambda p: p.replace(SPACE, " ").encode())(piece) for piece, kind in pieces],
                                 pa.large_binary())
        self.blank = next((i for i, (piece, _) in enumerate(pieces) if piece == SPACE), None)
        #: Bytes that each piece takes of the normalised text.
        self.widths = np.array([1 if kind == kinds.BYTE else len(piece.encode()) for piece, kind in pieces], np.int32)

    def use_changes(self, changes: dict[str, str]) -> None:
        """Take what the compiled map replaces, by source text."""
        self.changes = changes
        self.longest: dict[str, int] = {}
        for key in changes:
            self.longest[key[0]] = max(self.longest.get(key[0], 0), len(key))
        self.first = re.compile("[" + "".join(map(re.escape, self.longest)) + "]") if changes else None

    def _replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text with the longest replaceable prefix at each place replaced, and each byte's source."""
        parts, sources, chars, at = [], [], 0, 0

        def keep(upto: int) -> int:
            plain = text[chars:upto].encode()
            parts.append(plain)
            sources.append(np.arange(at, at + len(plain), dtype=np.int32))
            return at + len(plain)

        for found in self.first.finditer(text) if self.first else ():
            start = found.start()
            if start < chars:
                continue
            sizes = range(self.longest[text[start]], 0, -1)
            key = next((text[start:start + n] for n in sizes if text[start:start + n] in self.changes), None)
            if key is not None:
                at = keep(start)
                parts.append(self.changes[key].encode())
                sources.append(np.full(len(parts[-1]), at, np.int32))
                chars, at = start + len(key), at + len(key.encode())
        end = keep(len(text))
        return b"".join(parts), np.concatenate([*sources, np.array([end], np.int32)])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model reads it; per byte, and for the end, the offset of its source byte."""
        data, source = self._replaced(text)
        start = 0
        if self.squeeze:
            size = _BLANK_END.search(data).start()
            own = np.frombuffer(data, np.uint8, size)
            kept = np.flatnonzero((own != 0x20) | (np.append(0x20, own[:-1]) != 0x20))
            data, source = own[kept].tobytes(), source[np.append(kept, size)]
            start = len(text[:next((i for i, c in enumerate(text) if self.changes.get(c, c) != " "), 0)].encode())
        if self.prefix and (data if self.squeeze else text):
            data = data + b" " if self.at_end else b" " + data
            source = np.append(source, source[-1]) if self.at_end else np.append(np.int32(start), source)
        if self.escape:
            blank = np.frombuffer(data, np.uint8) == 0x20
            source = np.repeat(source, np.append(np.where(blank, 3, 1), 1))
            data = data.replace(b" ", SPACE.encode())
        return data.decode(), source

    def _widths(self, text: str, ids: np.ndarray) -> np.ndarray:
        """How many bytes of the normalised text each piece takes."""
        widths = self.widths[ids]
        unknown = ids == self.unknown
        if unknown.any():
            found = self.library.encode(text, return_type="proto").pieces
            widths[unknown] = [len(p.surface.encode()) for p in found if p.id == self.unknown]
        return widths

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's piece ids, begin and end marks included, with their first and last source bytes."""
        normal = [self.normalise(text) for text in texts]
        pieces = self.library.encode([text for text, _ in normal], num_threads=1)
        for (text, source), own in zip(normal, pieces):
            ids = np.array(own, np.int32)
            edges = source[np.concatenate([[0], np.cumsum(self._widths(text, ids))])]
            yield (np.concatenate([[self.begin], ids, [self.end]]).astype("<u4"),
                   np.concatenate([[0], edges]).astype(np.int32), np.concatenate([[0], edges[1:], edges[-1:]]).astype(np.int32))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the pieces spell, without the space that encoding puts before the first one."""
        surfaces = self.surfaces.take(pa.array(ids))
        _, offsets, data = surfaces.buffers()
        ends = np.frombuffer(offsets, np.int64)[surfaces.offset:surfaces.offset + len(ids) + 1]
        text = (data.to_pybytes() if data else b"")[ends[0]:ends[-1]].decode("utf-8", "mark_each_byte")
        return text[self._added_spaces(ids.tolist()):]

    def _added_spaces(self, ids: list[int]) -> int:
        """Spaces at the start that stand for no text: one, or one a piece where the model squeezes spaces."""
        added = 0
        for piece in ids if self.prefix or self.squeeze else ():
            if piece not in self.silent:
                added += piece in self.spaced
                if not self.squeeze or piece != self.blank:
                    break
        return added


def coder(model_file: str) -> PieceCoder:
    """The worker's coder for a model file, kept between tasks."""
    if model_file not in _coders:
        with open(model_file, "rb") as file:
            _coders[model_file] = PieceCoder(file.read())
    return _coders[model_file]


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts with a SentencePiece model and say where each piece lies in them.

    Returns one row per row of ``docs``: the id, ``token_bytes`` (ids with begin
    and end marks, little-endian unsigned 32-bit), and the arrays ``starts`` and
    ``ends``: the bytes of the UTF-8 text that each piece stands for, end
    exclusive.  Pieces follow each other without gaps unless the model drops
    characters; a character that has no piece gives one piece per byte.

    A null or empty text has only the two marks, very long texts are encoded
    whole, repeated rows each by itself, an empty table gives none, and other
    columns, whatever their names, are not read.  There is no shuffle.
    ``model_file`` must be readable on every executor.
    """
    schema = pa.schema([("id", pa.int64()),
                        ("token_bytes", pa.binary()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])

    def encode(batches):
        own = coder(model_file)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                texts = [data[a:b].tobytes().decode("utf-8", "mark_each_byte") for a, b in zip(offsets[:-1], offsets[1:])]
                ids, starts, ends = zip(*own.encode(texts))
                edges = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array([x.tobytes() for x in ids], pa.binary()),
                     *(pa.ListArray.from_arrays(edges, np.concatenate(x)) for x in (starts, ends))], schema=schema)

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        encode, "id long, token_bytes binary, starts array<int>, ends array<int>").withColumnRenamed("id", id_column)


def decode_pieces(encoded: DataFrame, model_file: str, id_column: str = "doc_id", tokens_column: str = "token_bytes") -> DataFrame:
    """The texts that token ids spell, as (id, token_bytes, ``decoded``); null ids give an empty text."""
    def decode(batches):
        own = coder(model_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                texts = [own.decode(np.frombuffer(x or b"", "<u4")) for x in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=["id", "tokens", "decoded"])

    return encoded.select(F.col(id_column).cast("long"), F.col(tokens_column)).mapInArrow(
        decode, "id long, tokens binary, decoded string").withColumnsRenamed({"id": id_column, "tokens": tokens_column})
