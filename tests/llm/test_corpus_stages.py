"""Stages of the corpus pipeline on documents without an id, or with one that others have too."""

import random

import corpus_pipeline


def test_documents_with_missing_and_repeated_ids_stay(spark):
    rng = random.Random(3)
    one, two, three, four, five = ([f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(60)] for _ in range(5))
    near = lambda words: " ".join(words[:-1] + ["changed"])
    one, two, three, four, five = near(one), near(two), near(three), near(four), " ".join(five)
    rows = [(None, one), (None, two), (None, two), (None, None), (1, three), (7, three + " more"), (7, four), (7, four), (8, five), (None, five + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    want = [(None, None), (None, one), (None, two), (1, three), (7, four), (8, five)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_passages_are_cut_from_documents_without_id(spark):
    passage, other = (" ".join(f"{w}{i}" for i in range(25)) for w in "pq")
    rows = [(3, passage), (None, f"before {passage} after"), (None, f"own {other}"), (None, f"{other} own"), (None, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_chars long")
    left = [(r.doc_id, " ".join((r.text or "").split())) for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()]
    assert (3, passage) in left and (None, "before after") in left and len(left) == len(rows)
    assert sum(other in text for _, text in left) == 1 and (None, "own") in left


def test_stages_keep_all_columns_of_any_table(spark, tmp_path):
    names = "lang string, n_chars long, score int, N_words int, n_hit int, _found int, spans string, component_id int"
    row = ("en", 0, 1, 2, 3, 4, "5", 6)
    rows = [(i, t, *row) for i, t in enumerate(["one two three", "grobble " * 3, None, "", "x " * 12 + "end"])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {names}")
    spark.createDataFrame([("q1", " ".join(["x"] * 10))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        got = kept.collect()
        assert {r.doc_id for r in got} == ({0, 1, 2, 3} if stage is corpus_pipeline.drop_contaminated else {0, 1, 2, 3, 4})
        assert all((r.lang, *r[4:]) == ("en", *row[2:]) for r in got)
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs.where("false"), "").count() == 0
