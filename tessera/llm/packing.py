"""Best-fit packing of documents into token sequences of a fixed length.

Packing needs only lengths, and there are no more different lengths than tokens
in a sequence. So the driver plans over a histogram: from the longest length
down, all pieces of a length go to the fullest sequences that still have room
for them. Equal sequences are planned as one range, so the plan has some
thousand entries, however many documents there are. Each piece then takes its
slot by a join on its length and its rank among pieces of that length.

Rows: a null or empty text has no tokens but the end token. Repeated rows are
packed each. A missing id stays null. Columns other than the two named are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import ID, encoder
from tessera.llm.words import blocks
from tessera.session import new_workspace

END_ID = 1

_PIECE = "id long, piece int, start long, length int, ids_crc32 long, task int, task_rank long"
_PLAN = "length int, first_rank long, end_rank long, copies long, sequence long, at int"


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``histogram``, which counts pieces by length.

    An entry ``(length, first_rank, end_rank, copies, sequence, at)`` puts the
    pieces of that length with these ranks into sequences from ``sequence`` on,
    ``copies`` side by side in each, starting at offset ``at``.
    """
    entries, used = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges (first sequence, count)
    order: list[int] = []  # those with ranges, sorted

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                insort(order, free)
            room.setdefault(free, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            k = bisect_left(order, length)
            if k < len(order):
                free = order[k]
                first, count = room[free].pop()
                if not room[free]:
                    del room[free], order[k]
            else:
                free, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            copies = free // length
            full = min(count, left // copies)
            if full:
                entries.append((length, rank, rank + full * copies, copies, first, capacity - free))
                leave(free - copies * length, first, full)
                rank, left = rank + full * copies, left - full * copies
            if left and full < count:  # the last pieces don't fill a sequence as the others do
                entries.append((length, rank, rank + left, left, first + full, capacity - free))
                leave(free - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(free, first + full, count - full)
    return entries


def _pieces(tokenizer, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ranks = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([END_ID], ID).tobytes()
        names = ["id", "piece", "start", "length", "ids_crc32", "task", "task_rank"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
        for batch in blocks(batches, "text", 1 << 20):
            rows = []
            for key, ids in zip(batch["id"].to_pylist(), encoder(tokenizer.value).encode(batch["text"].to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), capacity * ID.itemsize)):
                    own = ids[start : start + capacity * ID.itemsize]
                    length = len(own) // ID.itemsize
                    rows.append((key, piece, start // ID.itemsize, length, zlib.crc32(own), task, int(ranks[length])))
                    ranks[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def pack_documents(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 4096
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. A document is its ids and
    the end id; only longer ones are cut. A piece has ``piece`` (its number),
    ``start`` and ``length`` in its document, the ``ids_crc32`` of its ids as
    little-endian 32-bit integers, ``sequence_id`` and ``offset`` there.
    """
    spark = documents.sparkSession
    path = f"{new_workspace(spark, 'packing')}/pieces"
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    texts.mapInArrow(_pieces(spark.sparkContext.broadcast(tokenizer), capacity), _PIECE).write.parquet(path)
    pieces = spark.read.schema(_PIECE).parquet(path)

    # A piece's rank: those of its length in earlier tasks, and in its own before it.
    by_task = pieces.groupBy("length", "task").agg(F.count("task").alias("n"))
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("task_rank"))

    slots = spark.createDataFrame(plan(histogram, capacity), _PLAN).withColumnRenamed("length", "slot_length")
    own = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    turn = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), own).select(
        F.col("id").alias(id_column), "piece", "start", F.col("length").cast("long"), "ids_crc32",
        (F.col("sequence") + F.floor(turn / F.col("copies"))).alias("sequence_id"),
        (F.col("at") + turn % F.col("copies") * F.col("length")).alias("offset"),
    )
