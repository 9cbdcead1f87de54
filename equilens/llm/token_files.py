"""A compressed table of token ids, written and read in parallel.

Texts are tokenised in ascending document order and entropy-coded with a static
range asymmetric numeral system. Each row of the table is a segment of about
four million ids that share one frequency table. A segment is cut into blocks
that decode on their own; in a block, ids are dealt over interleaved coder
states, so numpy codes one id of every state at a time. A block carries a
checksum of its ids and, at regular steps, the coder states, from which reading
can start in its middle.

The container is Parquet, so that Spark commits the files of finished tasks
only, in any store it can write to.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tokens
from .batches import pieces

BITS = 18
LANES = 128
STEPS = 1024
BLOCK = LANES * STEPS
SEGMENT = 32 * BLOCK
MARK_EVERY = 256
LOW = np.uint64(1 << 31)

# Words that a worker remembers while it encodes a whole table.
CACHED_WORDS = 1_000_000

SCHEMA = (
    "part int, first_id long, doc_ids array<long>, lengths array<long>, symbols binary, frequencies binary,"
    " blocks array<struct<n:int, words:binary, states:binary, read:array<int>, crc32:long>>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of 2**BITS, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << BITS:
        raise ValueError("more distinct ids than the frequency table can hold")
    total = 1 << BITS
    shares = np.maximum(1, counts * (total - len(symbols)) // counts.sum()).astype(np.int64)
    spare = total - int(shares.sum())
    while spare < 0:
        at = np.argsort(-shares, kind="stable")[: -spare]
        at = at[shares[at] > 1]
        shares[at] -= 1
        spare += len(at)
    shares[np.argmax(shares)] += spare
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_blocks(places: np.ndarray, shares: np.ndarray) -> list[dict]:
    """Words and marks of each block of ``places`` (block, step, lane).

    A mark holds the coder states and the number of words read before a step;
    the first is the start of the block.
    """
    n, steps, lanes = places.shape
    f, low = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    x = np.full((n, lanes), LOW, np.uint64)
    words, sent, states = np.zeros(places.shape, np.uint32), np.zeros(places.shape, bool), []
    for t in range(steps - 1, -1, -1):
        share = f[places[:, t]]
        full = x >= share << np.uint64(63 - BITS)
        words[:, t], sent[:, t] = x.astype(np.uint32), full
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // share
        x = (whole << np.uint64(BITS)) + (x - whole * share) + low[places[:, t]]
        if t % MARK_EVERY == 0:
            states.append(x)
    marks = np.stack(states[::-1], 1).astype("<u8")
    read = np.cumsum(sent.sum(2), 1) - sent.sum(2)
    return [
        {"words": words[b][sent[b]].astype("<u4").tobytes(), "states": marks[b].tobytes(), "read": read[b, ::MARK_EVERY].tolist()}
        for b in range(n)
    ]


def decode_blocks(blocks: list[dict], shares: np.ndarray, steps: int, mark: int = 0) -> np.ndarray:
    """Places in the frequency table (block, step, lane), from a mark to the end."""
    f, low = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
    slot_of = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    streams = [np.frombuffer(b["words"], "<u4") for b in blocks]
    x = np.stack([np.frombuffer(b["states"], "<u8").reshape(-1, LANES)[mark] for b in blocks]).astype(np.uint64)
    words = np.concatenate([*streams, np.zeros(1, np.uint32)]).astype(np.uint64)
    sizes = np.array([len(s) for s in streams], np.int64)
    at = np.cumsum(sizes) - sizes + [b["read"][mark] for b in blocks]
    out = np.empty((len(blocks), steps - mark * MARK_EVERY, LANES), np.int32)
    for t in range(out.shape[1]):
        slot = x & np.uint64((1 << BITS) - 1)
        s = slot_of[slot]
        out[:, t] = s
        x = f[s] * (x >> np.uint64(BITS)) + slot - low[s]
        need = x < LOW
        taken = np.cumsum(need, 1)
        next_words = words[np.clip(at[:, None] + taken - 1, 0, len(words) - 1)]
        x = np.where(need, x << np.uint64(32) | next_words, x)
        at = at + taken[:, -1]
    return out


def encode_segment(ids: np.ndarray) -> dict:
    """One segment's frequency table and blocks; only the last block may be shorter."""
    symbols, shares = frequency_table(ids)
    places = np.searchsorted(symbols, ids).astype(np.int32)
    whole = len(ids) // BLOCK
    found = encode_blocks(places[: whole * BLOCK].reshape(whole, STEPS, LANES), shares) if whole else []
    if rest := len(ids) - whole * BLOCK:
        steps = -(-rest // LANES)
        # The last step is filled up with the cheapest symbol.
        last = np.full(steps * LANES, np.argmax(shares), np.int32)
        last[:rest] = places[whole * BLOCK :]
        found += encode_blocks(last.reshape(1, steps, LANES), shares)
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    for b, block in enumerate(found):
        part = data[4 * b * BLOCK : 4 * (b + 1) * BLOCK]
        block |= {"n": len(part) // 4, "crc32": zlib.crc32(part)}
    return {"symbols": symbols.astype("<u4").tobytes(), "frequencies": shares.astype("<u4").tobytes(), "blocks": found}


def decode_segment(segment: dict) -> np.ndarray:
    """The ids of a segment; a block that does not match its checksum is an error."""
    symbols, shares = np.frombuffer(segment["symbols"], "<u4"), np.frombuffer(segment["frequencies"], "<u4")
    blocks, parts = segment["blocks"], []
    whole = [b for b in blocks if b["n"] == BLOCK]
    for group in (whole, blocks[len(whole) :]):
        if group:
            got = symbols[decode_blocks(group, shares, -(-group[0]["n"] // LANES))].reshape(len(group), -1)
            parts += [got[i, : b["n"]] for i, b in enumerate(group)]
    for part, block in zip(parts, blocks, strict=True):
        if zlib.crc32(np.ascontiguousarray(part, "<u4")) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def write_token_table(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text to a new table at ``path``, in ascending doc_id order.

    Each text's ids end with the end id; a null text counts as empty. Rows that
    repeat a doc_id are ordered by text and all kept.
    """
    vocabulary = tokenizer or tokens.default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = None
        doc_ids: list[int] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "first_id": first, "doc_ids": doc_ids, "lengths": np.concatenate(lengths).tolist()}
            return pa.RecordBatch.from_pylist([row | encode_segment(np.concatenate(ids))], schema=ARROW)

        for batch in pieces(batches):
            if part is None:
                part, first = batch.column("part")[0].as_py(), 0
            got, ends = tokens.encoder(vocabulary, CACHED_WORDS).encode(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            lengths.append(np.diff(ends, prepend=0))
            ids.append(got)
            held += len(got)
            if held >= SEGMENT:
                yield segment()
                first, doc_ids, lengths, ids, held = first + held, [], [], [], 0
        if ids:
            yield segment()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, SCHEMA).write.parquet(path)


ARROW = pa.schema([
    ("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("symbols", pa.binary()), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("words", pa.binary()), ("states", pa.binary()), ("read", pa.list_(pa.int32())), ("crc32", pa.int64())]))),
])


def read_token_table(spark: SparkSession, path: str, checksums_only: bool = False) -> DataFrame:
    """One row per document: doc_id, start (all ids before it in the table), n_tokens, ids_crc32 and ids.

    ``checksums_only`` leaves the ids out; they are decoded all the same.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment = batch.slice(i, 1).to_pylist()[0]
                ids = np.ascontiguousarray(decode_segment(segment), "<u4")
                lengths = np.array(segment["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), segment["lengths"], strict=True)]
                columns = [pa.array(segment["doc_ids"], pa.int64()), pa.array(ends - lengths + segment["first_id"] + segment["before"]), pa.array(lengths), pa.array(sums, pa.int64())]
                if not checksums_only:
                    columns.append(pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * (not checksums_only)
    table = spark.read.schema(SCHEMA).parquet(path)
    # One row per written partition: where its ids begin.
    sizes = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("before"))
    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * (not checksums_only)
    return table.join(F.broadcast(begins), "part").mapInArrow(decode, kind)


def stored_token_table(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token table to a new folder under ``folder`` and read it back."""
    path = f"{folder}/tokens-{uuid.uuid4().hex}"
    write_token_table(documents, path, tokenizer)
    return read_token_table(documents.sparkSession, path, checksums_only=True)
