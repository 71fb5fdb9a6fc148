import random

from valuelens.llm.lines import without_repeated_lines


def edits(a, b):
    """Words put in, left out or replaced between two lists, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(texts, min_words):
    lines = [(d, n, line.lower().split()) for d, t in sorted(texts.items()) for n, line in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    match = lambda w, v: w == v or min(len(w), len(v)) >= min_words and edits(w, v) <= 1
    gone = {(d, n) for k, (d, n, w) in enumerate(lines) if any(match(w, v) for _, _, v in lines[:k])}
    return {d: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone)
            for d, t in texts.items()}


def test_equals_comparing_all_lines(spark):
    rng = random.Random(5)  # invented lines: copies with zero to two random edits
    base = [[rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(3, 12))] for _ in range(12)]
    texts = {1: None, 2: "", 3: "\n\n \n"}
    for doc in range(4, 60):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = list(rng.choice(base))
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = [rng.choice("abcxyz")] * rng.randint(0, 1)
                words = words or ["q"]
            lines.append(("  " if rng.random() < .2 else " ").join(words).upper() if rng.random() < .2 else " ".join(words))
        texts[doc] = "\n".join(lines)
    rows = [(d, t, "x") for d, t in texts.items()]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, lines string"), min_words=4)
    assert {r.doc_id: r.text for r in got.collect()} == expected(texts, 4)


def test_repeated_rows_and_missing_ids(spark):
    line = "one two three four five six seven eight"
    rows = [(None, line), (5, line), (5, line), (5, "other text"), (7, line + "\nshort line")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (5, line), (5, line), (5, "other text"), (7, "short line")]


def test_a_full_copy_loses_its_short_lines_too(spark):
    text = "Part one\n\none two three four five six seven eight\nYes."
    rows = [(1, text), (2, text), (3, "Part two\nyes.\nNo.")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {1: (text, 0), 2: ("", 3), 3: ("Part two\nNo.", 1)}


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
