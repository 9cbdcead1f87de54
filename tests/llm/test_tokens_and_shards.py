"""The token table's round trip, packing and shards."""

import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from equilens.llm import token_files
from equilens.llm.packing import pack, plan, token_pieces
from equilens.llm.sharding import communication_matrix, draw, shuffle_into_shards
from equilens.llm.tokens import default_tokenizer, encoder
from equilens.session import work_dir


def ids_of(texts):
    t = Tokenizer.from_file(default_tokenizer())
    return [(i, t.encode(x or "", add_special_tokens=False).ids + [1]) for i, x in sorted(texts, key=lambda r: (r[0], r[1] or ""))]


def test_token_table_round_trip(spark, documents, texts, nothing):
    path = f"{work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_table(documents, path)
    got = sorted((r.start, r.doc_id, r.ids) for r in token_files.read_token_table(spark, path).collect())
    want, start = [], 0
    for i, ids in ids_of(texts):
        want.append((start, i, ids))
        start += len(ids)
    assert got == want
    assert token_files.stored_token_table(nothing, work_dir(spark)).count() == 0


def test_marks_that_letters_end_in_join_the_punctuation(spark):
    rng = random.Random(9)
    odd = ["TÜRKİYE CUMHURİYETİ.", "क़, ख़! ग़", "Å.é!ñ?", "İ", "x.İ.y", "ﬁ-ﬂ", "日本。語."] + ["".join(rng.choice("aZ9İक़é.,!- \n'") for _ in range(30)) for _ in range(300)]
    got, ends = encoder(default_tokenizer()).encode(pa.array(odd))
    assert [x.tolist() for x in np.split(got, ends[:-1])] == [ids for _, ids in ids_of(enumerate(odd))]


def test_blocks_decode_from_any_mark_and_notice_damage():
    ids = np.random.default_rng(0).zipf(1.4, token_files.BLOCK + 77).astype(np.uint32) % 5000
    segment = token_files.encode_segment(ids)
    assert (token_files.decode_segment(segment) == ids).all()
    symbols, shares = (np.frombuffer(segment[k], "<u4") for k in ("symbols", "frequencies"))
    tail = symbols[token_files.decode_blocks(segment["blocks"][:1], shares, token_files.STEPS, mark=2)].ravel()
    assert (tail == ids[2 * token_files.MARK_EVERY * token_files.LANES : token_files.BLOCK]).all()
    segment["blocks"][0]["crc32"] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_segment(segment)


def test_packing_places_every_piece_once(documents, texts, nothing):
    rows = pack(token_pieces(documents, capacity=64), capacity=64).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in ids_of(texts))
    assert pack(token_pieces(nothing)).count() == 0


def fewest(lengths, capacity):
    """The least number of sequences, by trying all packings."""
    best = [len(lengths)]

    def put(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i]:
                put(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1 :]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best[0]


def test_packing_is_near_the_optimum():
    rng = random.Random(1)
    over = 0
    for _ in range(150):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 8))), reverse=True)
        runs, n = plan(dict(Counter(lengths)), 20)
        assert Counter({k: sum(r[2] for r in runs if r[0] == k) for k in set(lengths)}) == Counter(lengths)
        over += n - fewest(lengths, 20)
    assert 0 <= over <= 3


def test_shards_are_exact_and_repeatable(documents, texts, nothing):
    shards = shuffle_into_shards(documents, 7, seed=3).collect()
    sizes = Counter(r.shard for r in shards)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert Counter((r.doc_id, r.text) for r in shards) == Counter(texts)
    assert all(sorted(r.slot for r in shards if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert shuffle_into_shards(nothing, 7).count() == 0
    clashing = documents.selectExpr("*", "1 p", "2 cuts", "3 _row", "4 _n", "5 _g", "6 _P")
    assert sorted((r.doc_id, r.p, r.cuts, r["_row"], r["_n"], r["_g"], r["_P"]) for r in shuffle_into_shards(clashing, 3).collect()) == sorted((i, 1, 2, 3, 4, 5, 6) for i, _ in texts)


def test_matrix_keeps_margins_and_draws_have_the_right_mean():
    matrix = np.array(communication_matrix([5, 0, 1000, 17], 4, 1))
    assert matrix.sum(1).tolist() == [5, 0, 1000, 17] and np.ptp(matrix.sum(0)) <= 1
    rng = np.random.default_rng(0)
    drawn = [draw(rng, 30, 100, 20) for _ in range(4000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
