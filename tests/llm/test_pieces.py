"""Offset-preserving encoding against the library's own results."""
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

import corpus_pipeline
from twinbook.llm.pieces import PieceCodec, encode_pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  a  b ", "plain words", "é é ｶﾞ ① ﬁ ½ ™", "line\nbreak\r\n\ttab", "▁ already ▁▁", "日本語 テスト",
       "🙂👩‍👩‍👧 x", " nb　wide​", "<s> </s> <unk> <0x0A>", "a\0b", "x" * 5000, "Ǆ ǅ İ ß ŉ"]


def with_normaliser(model: bytes, **spec) -> bytes:
    """The model with another normaliser."""
    out = proto.ModelProto.FromString(model)
    name = spec.pop("rules", None)
    if name:
        made = sentencepiece.SentencePieceNormalizer(rule_name=name).serialized_model_proto()
        out.normalizer_spec.CopyFrom(proto.ModelProto.FromString(made).normalizer_spec)
    for key, value in spec.items():
        setattr(out.normalizer_spec, key, value)
    return out.SerializeToString()


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as file:
        return file.read()


@pytest.mark.parametrize("spec", [
    {}, {"rules": "nmt_nfkc"}, {"rules": "nmt_nfkc_cf", "remove_extra_whitespaces": False},
    {"remove_extra_whitespaces": True}, {"add_dummy_prefix": False}])
def test_ids_and_spans_equal_the_library(model, spec):
    model = with_normaliser(model, **spec)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choices("ab é①ﬁ ½▁\n日🙂", k=pick.randrange(40))) for _ in range(300)]
    own = PieceCodec(model)
    for text, (ids, starts, ends) in zip(texts, own.encode([t.encode() for t in texts])):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text
        assert all(starts <= ends) and all(ends[:-1] <= ends[1:])
        raw = text.encode()
        whole = b"".join(raw[a:b] for a, b in zip(starts, ends))
        if not spec:
            assert whole == raw


def test_every_row_is_encoded_and_decodes_back(spark, model):
    rows = [(1, "Hello  wörld\n", 7), (1, "Hello  wörld\n", 7), (2, None, None), (None, "", 1), (3, "b " * 40000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = encode_pieces(docs, MODEL, keep=("doc_id", "text", "ids")).collect()
    assert sorted(r.decoded for r in out) == sorted((t or "") for _, t, _ in rows)
    assert all(len(r.ids) == len(r.starts) == len(r.ends) for r in out)
    assert min(len(r.ids) for r in out) == 8
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_pipeline_tokens_come_with_the_decoded_text(spark):
    rows = [(1, "Hello  wörld\n", "en", "web"), (2, None, "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = corpus_pipeline.tokens(spark, docs, "").collect()
    assert {r.doc_id: r.decoded for r in out} == {1: "Hello  wörld\n", 2: ""}
