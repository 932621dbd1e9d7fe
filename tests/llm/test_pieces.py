"""Piece encoding against the SentencePiece library, on random texts and several normalisers."""

import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tripleflow.llm.jobs import piece_model_file
from tripleflow.llm.pieces import PieceCoder, decode_pieces, encode_pieces

ALPHABET = "abc  de \n\t▁é😀ｱﾞ①ﬁ e漢か゛<s>0x0A\x7f "


@pytest.fixture(scope="module")
def character_map():
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    return ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap


@pytest.mark.parametrize("mapped", [False, True])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
def test_ids_spans_and_texts_are_the_librarys(character_map, mapped, squeeze, prefix):
    with open(piece_model_file(), "rb") as file:
        model = ModelProto.FromString(file.read())
    spec = model.normalizer_spec
    spec.precompiled_charsmap = character_map if mapped else b""
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = squeeze, prefix
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    coder, rng = PieceCoder(model.SerializeToString()), random.Random(3)
    texts = ["", " ", *("".join(rng.choices(ALPHABET, k=rng.randrange(14))) for _ in range(800))]
    for text, (ids, starts, ends) in zip(texts, coder.encode(texts)):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert coder.decode(ids) == library.decode(ids.tolist())
        found = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        own = list(zip(ids.tolist(), starts.tolist(), ends.tolist()))[1:-1]
        assert [x for x in own if not library.is_byte(x[0])] == [x for x in found if not library.is_byte(x[0])]
        if not mapped and not squeeze:  # nothing is dropped, so the pieces cover the text
            assert b"".join(text.encode()[a:b] for _, a, b in own) == text.encode()
    for _ in range(300):
        ids = [rng.choice([rng.randrange(3, 32000), rng.randrange(3, 259), 0]) for _ in range(rng.randrange(6))]
        assert coder.decode(np.array(ids, "<u4")) == library.decode(ids)


def test_whole_table_with_odd_rows(spark):
    long = "many words and no end " * 60_000
    rows = [(1, None, "x", 7), (2, "", "x", 7), (3, long, None, 7), (4, "a  b", "x", None), (4, "a  b", "x", None), (None, "é", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string, token_bytes int")
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model_file())
    encoded = encode_pieces(docs, piece_model_file())
    got = sorted(((r.doc_id, np.frombuffer(r.token_bytes, "<u4").tolist()) for r in encoded.collect()), key=str)
    assert got == sorted(((r[0], library.encode(r[1] or "", add_bos=True, add_eos=True)) for r in rows), key=str)
    texts = sorted(((r.doc_id, r.decoded) for r in decode_pieces(encoded, piece_model_file()).collect()), key=str)
    assert texts == sorted(((r[0], r[1] or "") for r in rows), key=str)
    assert encode_pieces(docs.limit(0), piece_model_file()).count() == 0
