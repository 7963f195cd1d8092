"""Token ids of a corpus in compressed files: canonical Huffman codes and blocks that decode alone.

Documents are put in the order of their ids and encoded to token ids. Global
counts of the ids give one canonical code of limited length, which a file
``code`` beside the data holds as lengths alone. A block holds the bits of some
whole documents, their ids and lengths, the place of its first token in the
whole corpus, and a bit offset for every ``CHECKPOINT`` tokens. Decoding looks
bits up in a table and runs from all checkpoints of a block at once.

Blocks are rows of Parquet files in one folder per range of document ids, in
rising order, so Spark commits, finds and reads them on any storage.

Rows: a null or empty text has only the end token. Repeated ids keep all their
rows, in the order of their texts. A missing id comes first. Other columns are
ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import ID, encoder
from tessera.llm.words import blocks
from tessera.session import new_workspace

END_ID = 1
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 18

_TOKENS = "id long, shard int, start long, ids binary"
_BLOCK = "shard int, start long, keys array<long>, lengths array<long>, checkpoints array<long>, bits binary"


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of the best prefix code of at most ``limit`` bits, by package-merge; 0 for ids that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single, merged, levels = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((single, pairs))
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < len(single))
    take = 2 * len(used) - 2
    for is_single in reversed(levels):
        own = int(is_single[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from ``lengths``: rising with the length, then with the id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes, limit = np.zeros(len(lengths), np.uint64), int(lengths.max(initial=1))
    widths = np.uint64(1) << (limit - lengths[order].astype(np.int64)).astype(np.uint64)
    codes[order] = (np.cumsum(widths, dtype=np.uint64) - widths) >> (limit - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


def encode_ids(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of ``ids``, highest first, and the bit offset of each CHECKPOINT-th id."""
    own = lengths[ids].astype(np.int64)
    ends = np.cumsum(own)
    starts = ends - own
    word = starts >> 5
    wide = codes[ids] << (64 - (starts & 31) - own).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    bits = np.zeros((int(ends[-1]) >> 5) + 2, np.uint64)
    bits[word[first]] += np.add.reduceat(wide >> np.uint64(32), first)
    bits[word[first] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), first)
    return bits.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::CHECKPOINT]


def decoding_table(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Bits to look at, and for each value of these the id they start with and its length."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    limit = int(lengths.max(initial=1))
    spread = 1 << (limit - lengths[order].astype(np.int64))
    ids = np.zeros(1 << limit, np.uint32)
    filled = np.repeat(order, spread)
    ids[: len(filled)] = filled
    return limit, ids, lengths[ids].astype(np.int64)


def decode_ids(bits: bytes, checkpoints: np.ndarray, n: int, table: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block, decoded from all its checkpoints side by side."""
    limit, ids, lengths = table
    data = np.frombuffer(bits + bytes(CHECKPOINT * 4 + 8), np.uint8).astype(np.uint32)
    words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at, found = checkpoints.astype(np.int64), np.empty((CHECKPOINT, len(checkpoints)), ID)
    for step in found:
        seen = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - limit)
        step[:] = ids[seen]
        at = at + lengths[seen]
    return found.T.reshape(-1)[:n]


def _tokens(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, end = TaskContext.get().partitionId(), 0, np.array([END_ID], ID).tobytes()
        for batch in blocks(batches, "text", 1 << 20):
            ids = [x + end for x in encoder(tokenizer.value).encode(batch["text"].to_pylist())]
            starts = start + np.cumsum([0, *(len(x) // ID.itemsize for x in ids)])
            start = int(starts[-1])
            shards = pa.array(np.full(len(ids), shard, np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], shards, pa.array(starts[:-1]), pa.array(ids, pa.binary())], ["id", "shard", "start", "ids"]
            )

    return run


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            own = np.bincount(np.frombuffer(ids.as_buffer(), ID))
            if len(own) > len(total):
                total = np.concatenate((total, np.zeros(len(own) - len(total), np.int64)))
            total[: len(own)] += own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])


def _blocks(lengths, before: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths.value)
        names = ["shard", "start", "keys", "lengths", "checkpoints", "bits"]
        longs = pa.list_(pa.int64())

        def block(part: pa.RecordBatch) -> pa.RecordBatch:
            ids = [np.frombuffer(x.as_buffer(), ID) for x in part["ids"]]
            bits, checkpoints = encode_ids(np.concatenate(ids), lengths.value, codes)
            shard = part["shard"][0].as_py()
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([before[shard] + part["start"][0].as_py()], pa.int64()),
                pa.array([part["id"].to_pylist()], longs), pa.array([[len(x) for x in ids]], longs),
                pa.array([checkpoints], longs), pa.array([bits], pa.binary()),
            ], names)

        for batch in batches:
            # documents of one shard that follow one another, up to BLOCK_TOKENS tokens
            shards, starts = batch["shard"].to_pylist(), batch["start"].to_pylist()
            first = 0
            for k in range(1, batch.num_rows + 1):
                if k == batch.num_rows or shards[k] != shards[first] or starts[k] < starts[k - 1] or starts[k] - starts[first] >= BLOCK_TOKENS:
                    yield block(batch.slice(first, k - first))
                    first = k

    return run


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 20
) -> None:
    """Encode ``documents`` with ``tokenizer`` (the content of its file) into files in the new folder ``folder``."""
    spark = documents.sparkSession
    path = f"{new_workspace(spark, 'tokens')}/ids"
    ordered = (
        documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    )
    made = ordered.mapInArrow(_tokens(spark.sparkContext.broadcast(tokenizer)), _TOKENS)
    made.write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(_TOKENS).parquet(path)

    counted = tokens.select("ids").mapInArrow(_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    rows = counted.collect()  # one for each id of the vocabulary at most
    counts = np.zeros(max((r["token"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row["token"]] = row["n"]
    lengths = code_lengths(counts, limit)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")

    sizes = tokens.groupBy("shard").agg(F.sum(F.octet_length("ids") / ID.itemsize).cast("long").alias("n")).orderBy("shard")
    before, total = {}, 0
    for row in sizes.collect():
        before[row["shard"]], total = total, total + row["n"]
    encoded = tokens.mapInArrow(_blocks(spark.sparkContext.broadcast(lengths), before), _BLOCK)
    encoded.write.partitionBy("shard").parquet(f"{folder}/blocks")


def _documents(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoding = decoding_table(table.value)
        for batch in batches:
            for row in range(batch.num_rows):
                start, lengths = batch["start"][row].as_py(), np.array(batch["lengths"][row].as_py())
                ids = decode_ids(batch["bits"][row].as_py(), np.array(batch["checkpoints"][row].as_py()), lengths.sum(), decoding)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][row].values, pa.array(start + ends - lengths), pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary())],
                    ["id", "start", "ids"],
                )

    return run


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``id``, ``start`` (tokens of all documents before) and ``ids`` (little-endian 32-bit integers) of each document."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()["lengths"], np.uint8)
    stored = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks").select("start", "keys", "lengths", "checkpoints", "bits")
    return stored.mapInArrow(_documents(spark.sparkContext.broadcast(lengths)), "id long, start long, ids binary")
