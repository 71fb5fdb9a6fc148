import re
from collections import Counter, defaultdict

from valuelens.llm.divergence import source_profiles

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows):
    group_counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        group_counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        sources = sorted(s for l, s in groups if l == lang)
        share = {}
        for s in [*sources, None]:
            counts = [sum(group_counts[lang, o][t] for o in sources) if s is None else group_counts[lang, s][t] for t in kept]
            share[s] = [1 + 10**9 * (c + 1) // (sum(counts) + len(kept)) for c in counts]
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pair = [(-sum(map(f, share[s], share[o])), o) for o in sources if o != s]
            term = [(-f(p, q), t) for t, p, q in zip(kept, share[s], share[None]) if p > q and group_counts[lang, s][t]]
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pair))}
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, t) in enumerate(sorted(term)[:200])}
    return out


def check(spark, rows):
    docs = spark.createDataFrame([(i, *r, "") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, term string")
    got = [tuple(r) for r in source_profiles(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows)


def test_odd_texts(spark):
    # invented texts: copies in several sources, nulls, a group without terms, a language without kept terms, a long text
    rows = [("Apple banana éa ÉA 東京", "en", "a")] * 4 + [("Apple banana éa ÉA 東京", "en", "b"), ("apple pear_pear", "en", "b"), ("pear-apple", "en", None)] \
        + [("12 34", "en", "numbers"), (None, "en", "nothing"), ("rare", "de", "a"), ("words", "de", "b"), ("", None, None), ("apple " * 50000, "en", "c"), ("pear", "en", "a")]
    check(spark, rows)
    assert source_profiles(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_corpus(spark, sf_tiny):
    rows = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text", "lang", "source").collect()
    check(spark, [tuple(r) for r in rows])
