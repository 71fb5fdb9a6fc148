"""Near duplicates, benchmark passages and quality over small invented documents."""

import random

from valuelens.llm.decontamination import decontaminated, leaked_passages
from valuelens.llm.near_duplicates import near_duplicates
from valuelens.llm.quality import scored, train


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_comparing_all_documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "One  two"}
    for i in range(6, 120):
        words = (texts[rng.randrange(6, i)] if i > 20 and rng.random() < .6 else " ".join(word() for _ in range(60))).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    sets = {d: shingles(t) for d, t in texts.items()}
    label = {d: d for d in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[d]] == label[d] for d in texts):
            break
    rows = [(d, t, 0) for d, t in texts.items()] + [(None, "one two", 0)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bands int")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id} == {d: (len(sets[d]), label[d]) for d in texts}


def test_copied_and_clean_documents(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(n))
    items = [(i, text(25)) for i in range(5)] + [(9, None), (10, " ")]
    docs = [(i, text(200) + " " + (items[i][1].upper() if i < 5 else "") + ", " + text(50), "x") for i in range(20)] + [(30, None, ""), (31, "", "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string, share string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_passages(docs, items).collect()} == {(i, i) for i in range(5)}
    assert decontaminated(docs, items).count() == 17
    assert leaked_passages(docs, items.limit(0)).count() == 0 == leaked_passages(docs.limit(0), items).count()


def prose(rng, n, words=[f"w{i}" for i in range(20_000)], often=[1 / (i + 5) for i in range(20_000)]):
    """Invented text with common and rare words."""
    return rng.choices(words, often, k=n)


def test_every_copy_is_found_in_a_large_benchmark(spark):
    rng = random.Random(4)
    items = [(i, " ".join(prose(rng, rng.randint(15, 59)))) for i in range(3000)]
    docs = [(i, " ".join(prose(rng, rng.randint(0, 90)) + [text] + prose(rng, 60))) for i, text in items]
    found = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.share) for r in found.collect()) == [(i, i, 1.0) for i, _ in items]


def test_long_passages(spark):
    rng = random.Random(5)
    items = [(i, " ".join(prose(rng, 150 * i))) for i in range(1, 9)]
    docs = [(i, " ".join(prose(rng, 300) + [text] + prose(rng, 300))) for i, text in items]
    found = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i, _ in items]


def test_paraphrases_with_changes_at_every_place(spark):
    rng = random.Random(6)
    passage, docs = prose(rng, 40), []
    for at in range(40):  # a third of the words in a row, then every third word
        for changed in ({(at + i) % 40 for i in range(13)}, {(at + 3 * i) % 40 for i in range(13)}):
            text = [f"new{i}" if i in changed else word for i, word in enumerate(passage)]
            docs.append((len(docs), " ".join(prose(rng, 100) + text + prose(rng, 100))))
    unrelated = [(1000 + i, " ".join(prose(rng, 240))) for i in range(100)]
    found = leaked_passages(spark.createDataFrame(docs + unrelated, "doc_id long, text string"),
                            spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [d for d, _ in docs]


def test_quality_ranks_prose_above_junk(spark):
    rng = random.Random(3)
    text = lambda i: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + ("###" if i % 4 == 0 else "") for _ in range(40)) + "."
    docs = spark.createDataFrame([(i, text(i), 1.0) for i in range(400)] + [(900, None, None), (901, "", None)], "doc_id long, text string, n double")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.quality_score for r in scored(docs, train(docs, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 4 != 0) for i in range(300, 400))
    assert len(got) == 402 and all(0 <= s <= 1 for s in got.values())


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, 1)]):
        model = train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert [r.quality_score for r in scored(docs, model).collect()] == [0.5, 0.5]
        assert scored(docs.limit(0), model).count() == 0
