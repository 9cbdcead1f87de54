"""Order min-hash fingerprints against their definition, and what they tell of edits."""

import random

import numpy as np
from pyspark.sql import functions as F

from equilens.llm import text_fingerprints as tf


def codes(text):
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def test_equal_stretches_are_numbered():
    hashes = tf.numbered_stretches(codes("abcabcabcx"), 3).tolist()
    assert len(set(hashes)) == len(hashes) == 8
    # The first occurrences are those of a shorter text; the second ones have a number of their own.
    assert hashes[:3] == tf.numbered_stretches(codes("abcab"), 3).tolist()
    assert len(tf.numbered_stretches(codes("ab"), 3)) == 1


def test_marks_take_the_two_least_in_text_order():
    rng = np.random.default_rng(1)
    factors, masks = tf._constants(16)
    room = np.empty(16 * tf.BLOCK, np.uint32)
    for n in (1, 2, 50, tf.BLOCK + 1, 3 * tf.BLOCK):
        hashes = rng.permutation(2**20)[:n].astype(np.uint32) * np.uint32(4093)
        marks = tf.marks_of(hashes, factors, masks, room)
        for mark, factor, mask in zip(marks.tolist(), factors[:, 0], masks[:, 0], strict=True):
            tried = ((hashes ^ mask) * factor).tolist()
            picks = sorted(sorted(range(n), key=lambda i: tried[i])[:2])
            values = [tried[i] for i in picks] if n > 1 else [tried[0], 2**32 - 1]
            want = tf._mixed(np.array([values[0]], np.uint64) * tf._STEP + np.uint64(values[1])) >> np.uint64(48)
            assert mark == int(want[0])


def test_likeness_falls_with_edits(spark, texts, nothing):
    rng = random.Random(6)
    text = " ".join(f"word{rng.randint(0, 999)}" for _ in range(400))
    half = len(text) // 2
    pairs = [
        ("same", text, text), ("nothing", None, ""), ("one empty", text, None), ("typo", text, text.replace("word7", "ward7", 3)),
        ("third", text, text[: 2 * len(text) // 3] + "".join(rng.choice("abcdefg ") for _ in range(half // 3 * 2))),
        ("moved", text, text[half:] + text[:half]), ("other", text, " ".join(f"thing{rng.randint(0, 999)}" for _ in range(400))), ("short", "é", "é"),
    ]
    rows = spark.createDataFrame(pairs, "name string, a string, b string").withColumn("FP_A", F.lit("clashes"))
    marked = tf.with_fingerprint(tf.with_fingerprint(rows, "a", "fp_a"), "b", "fp_b")
    near = {r.name: r.near for r in marked.select("name", tf.likeness("fp_a", "fp_b").alias("near")).collect()}
    assert near["same"] == near["nothing"] == near["short"] == 1 and near["one empty"] == 0
    assert 1 > near["typo"] > 0.7 > near["third"] > 0.1 > near["other"]
    # Every stretch is still there, but half of the pairs have changed their order.
    assert 0.25 < near["moved"] < 0.75
    assert tf.with_fingerprint(nothing).count() == 0
