"""Repeated passages, similar documents and benchmark items against brute force."""

import re

from pyspark.sql import functions as F

from equilens.llm.decontamination import benchmark_hits
from equilens.llm.repeats import remove_repeats
from equilens.llm.similar_sets import similar_groups

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeats_match_brute_force(documents, texts):
    words = [(i, BLANK_WORD.findall(t or "")) for i, t in texts]
    first = {}
    for i, w in words:
        for k in range(len(w) - 19):
            first[tuple(w[k : k + 20])] = min(first.get(tuple(w[k : k + 20]), (i, k)), (i, k))
    want = []
    for i, w in words:
        gone = {j for k in range(len(w) - 19) if first[tuple(w[k : k + 20])] < (i, k) for j in range(k, k + 20)}
        want.append((i, len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]))
    got = [(r.doc_id, r.n_words, r.n_removed, BLANK_WORD.findall(r.text or "")) for r in remove_repeats(documents).collect()]
    assert sorted(got) == sorted(want) and any(r[2] for r in want)


def test_similar_groups_match_brute_force(documents, texts):
    sets = []
    for i, t in texts:
        w = BLANK_WORD.findall(lower(t))
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = sorted(map(tuple, similar_groups(documents).collect()))
    assert got == sorted((i, len(s), group[i]) for i, s in sets)
    assert len(set(group.values())) < len(group)


def test_benchmark_hits_match_brute_force(spark, documents, texts):
    items = [(1, texts[2][1]), (2, "one"), (3, None), (4, " - "), (1, texts[2][1]), (5, (texts[20][1] or "").upper())]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = benchmark_hits(documents.withColumn("N_Words", F.lit("clashes")), spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        own, hit, ids = word.findall(lower(r.text)), set(), set()
        for i, t in items:
            w = word.findall(lower(t))
            for k in range(max(1, len(w) - 9)) if w else ():
                part = w[k : k + 10]
                for at in range(len(own) - len(part) + 1):
                    if own[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        ids.add(str(i))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(ids))
        assert sum(len(word.findall(lower(r.text[s.start : s.end]))) for s in r.spans) == len(hit)


def test_empty_tables(spark, nothing):
    assert remove_repeats(nothing).count() == similar_groups(nothing).count() == 0
    assert benchmark_hits(nothing, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
