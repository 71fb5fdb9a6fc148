import re
import zlib
from collections import Counter

from valuelens.llm.spelling import near_words, variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(rows):
    counts = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            if h % 199 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def check(spark, rows):
    got = variants(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert {tuple(r) for r in got.collect()} == by_hand([r[:2] for r in rows])


def test_odd_texts(spark):
    # invented texts: variants of a word in a chain, accents, a very long word, ties, nulls and repeated rows
    long = "ab" * 40000
    text = " ".join(["receive"] * 150 + ["recieve"] * 30 + ["receve"] * 26 + ["receves"] * 5 + ["Élevée élevéé"] * 5 + ["xXabcdef"] * 5 + ["élevée×"] * 30)
    rows = [(1, text, "x"), (1, text, "x"), (None, "planet planed " * 5, None), (3, None, ""), (4, "", ""), (5, f"{long} {long}c " * 6, "")]
    check(spark, rows)
    assert variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus_words(spark, sf_tiny):
    rows = [(r.doc_id, r.text, "") for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect()]
    check(spark, rows)


def test_blocks_of_one_cell_meet_each_other(spark, monkeypatch):
    monkeypatch.setattr("valuelens.llm.spelling.BLOCK_WORDS", 3)
    words = [f"{a}{b}{c}zzzz" for a in "eohp" for b in "eohp" for c in "eohp"]
    got = near_words(spark.createDataFrame([(w, 5) for w in words], "word string, n long")).collect()
    assert len(got) == len({(r.word, r.near) for r in got}) == sum(one_edit(a, b) for a in words for b in words)
