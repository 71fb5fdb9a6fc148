import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from valuelens.llm.sentence_pieces import MODEL_FILE, PieceModel, PieceTexts, decode, encode, piece_digests
from valuelens.llm.tokens import cached, vocabulary_file

CONTENT = vocabulary_file(name=MODEL_FILE)
LIBRARY = SentencePieceProcessor(model_proto=CONTENT)
# invented texts with odd white space, marks that look like control pieces, other scripts and long runs
ODD = ["", " ", "\n\n  x", "▁▁ a▁b", "a</s>b<s><unk><0x0A>", "\x00\x1f", "naïve 東京 🙂🙂", "=" * 3000, "a" * 3000,
       "word" * 800, " " * 700, "x   y  ", "ﬁ ½ ①", "​﻿"]


def check(text):
    ids, ends = cached(PieceModel, CONTENT).encode([text])[0]
    assert ids.tolist() == LIBRARY.encode(text, add_eos=True), text
    assert cached(PieceTexts, CONTENT).decode(ids) == LIBRARY.decode(ids.tolist()), text
    assert len(ends) == len(ids) and ends[-1] == len(text.encode()) and (ends[1:] >= ends[:-1]).all()


def test_odd_texts_equal_the_library():
    for text in ODD:
        check(text)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinorst hTlé'.,\n\t 19<|>-_\x1f▁東"), max_size=80))
def test_any_text_equals_the_library(text):
    check(text)


def test_spans_hold_the_text_of_their_piece():
    text = "The naïve  user, 東京 ok."
    ids, ends = cached(PieceModel, CONTENT).encode([text])[0]
    data, start = text.encode(), 0
    for i, end in zip(ids.tolist(), ends.tolist()):
        if not LIBRARY.is_byte(i) and not LIBRARY.is_control(i):
            assert data[start:end].decode().strip() == LIBRARY.id_to_piece(i).replace("▁", " ").strip()
        start = end


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab  ①½ﬁｱﾞé́が　\tk"), max_size=30))
def test_character_map_equals_the_library(text):
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = model_format.ModelProto.FromString(CONTENT)
    spec.normalizer_spec.CopyFrom(model_format.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec)
    model = cached(PieceModel, spec.SerializeToString())
    form, source = model.normalised(text)
    expected, places = rules.normalize(text, with_offsets=True)
    assert form == expected
    starts = [len(form[:i].encode()) for i in range(len(form) + 1)]
    assert [len(text.encode()[:source[s]].decode()) for s in starts] == places


def test_digests_of_a_table(spark):
    rows = [(1, "Hello there", "x"), (2, None, "y"), (3, "", None), (1, "Hello there", "x"), (None, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = piece_digests(docs, CONTENT).collect()
    assert len(got) == 5
    for row, (doc, text, _) in zip(got, rows):
        ids = LIBRARY.encode(text or "", add_eos=True)
        assert (row.doc_id, row.n_tokens) == (doc, len(ids))
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode(docs.limit(0), CONTENT).count() == 0
    assert [r.text for r in decode(encode(docs, CONTENT), CONTENT).collect()] == [text or "" for _, text, _ in rows]
