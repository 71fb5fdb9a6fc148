import random

import corpus_pipeline


def test_stages_narrow_the_corpus_down(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    docs, sizes = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == documents.columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0.6 * sizes[0] < sizes[-1] < sizes[0]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert tokens.where("n_tokens > 0").count() >= 0.99 * sizes[-1]


def test_planted_documents(spark, tmp_path):
    # invented texts: clean ones, copies, a repeated row, leaks of a benchmark passage, and rows without text or id
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=rng.randint(3, 8))) for _ in range(n))
    clean = [(i, prose(120), "en", "web", None) for i in range(40)]
    passage = prose(40)
    near = clean[3][1].split()
    near[5::60] = ["changed"] * len(near[5::60])
    planted = [(100, clean[2][1], "en", "web", None), (101, " ".join(near), "de", None, 1), (102, f"{prose(80)} {passage} {prose(80)}", "en", "web", None),
               clean[4], (103, None, None, None, None), (None, prose(90), "en", "web", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + planted, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = sorted((r.doc_id is None, r.doc_id or 0) for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert [d for none, d in left if not none and d != 103] == list(range(40)) and left[-1] == (True, 0)
