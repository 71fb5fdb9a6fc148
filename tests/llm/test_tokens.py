import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from valuelens.llm.tokens import VOCABULARY_FILE, TokenTexts, Vocabulary, cached, decode, encode, token_digests, vocabulary_file

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
# invented texts with odd white space, control strings, other scripts and long runs
ODD = ["", " ", "\n\n  x", "it's we'll  done\t\t", "a<|endoftext|>b<|endoftext|>", "\x1c\x1d a\x85b c", "naïve 東京 🙂🙂",
       "=" * 5000, "a" * 3000, "١٢٣ 12½", " ​ ", "don't 'S", "x \n"]


def check(text):
    content = vocabulary_file()
    words = cached(Vocabulary, content)
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    packed = words.encode(text)
    assert packed == b"".join(i.to_bytes(4, "little") for i in ids), text
    assert cached(TokenTexts, content).decode(np.frombuffer(packed, "<u4")).decode() == text


def test_odd_texts_equal_the_merge_rules():
    for text in ODD:
        check(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinorst hTlé'.,\n\t 19<|>-_\x1f"), max_size=80))
def test_any_text_equals_the_merge_rules(text):
    check(text)


def test_digests_of_a_table(spark):
    rows = [(1, "Hello there", "x"), (2, None, "y"), (3, "", None), (1, "Hello there", "x"), (None, "a", "")]
    got = token_digests(spark.createDataFrame(rows, "doc_id long, text string, ids string"), vocabulary_file()).collect()
    assert len(got) == 5
    for row, (doc, text, _) in zip(got, rows):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert (row.doc_id, row.n_tokens) == (doc, len(ids))
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    content = vocabulary_file()
    back = decode(encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), content), content)
    assert [r.text for r in back.collect()] == [text or "" for _, text, _ in rows]
    assert token_digests(back.limit(0), content).count() == 0
