"""Benchmark passages in documents, found by one Aho-Corasick automaton in one scan of each text.

Texts are normalised to their words (letters, digits and all characters beyond
ASCII, ASCII letters in lower case) with one space between them. The automaton
holds every run of ``width`` consecutive words of each benchmark text, or the
whole text if it has fewer words. Its matches are mapped back to word numbers,
and those to character offsets in the original text.

The benchmark goes to every task, so its size is checked: one with more than
``MOST_WINDOWS`` windows is split over several automata. These scan the texts one
after the other, and each adds to the words that those before it have hit.

Rows: a null or empty text, on either side, has no words and matches nothing.
An item without an id still marks words but isn't named. Items with equal ids
count once. Repeated documents get equal results; their other columns stay.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS_AND_DIGITS, LOWER, blocks
from tessera.session import new_workspace

#: Windows in one automaton, at most; they take about 200 bytes each in a task.
MOST_WINDOWS = 2_000_000

_NORMAL = bytes(LOWER[b] if LETTERS_AND_DIGITS[b] else 32 for b in range(256))

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def benchmark_windows(benchmark: DataFrame, item: str, text: str, width: int, most: int) -> Iterator[dict[str, set[str]]]:
    """Each window as text, with the ids of its items, in tables of at most ``most`` windows; one table at least."""
    windows: dict[str, set[str]] = defaultdict(set)
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        words = words_of(row[1])
        for k in range(max(1, len(words) - width + 1) if words else 0):
            window = (b" %s " % b" ".join(words[k : k + width])).decode("latin-1")
            if len(windows) == most and window not in windows:
                yield dict(windows)
                windows.clear()
            windows[window].update({row[0]} - {None})
    yield dict(windows)


def _word_places(text: str) -> np.ndarray:
    """Character offsets in ``text`` at which each word starts and ends."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate(([False], LETTERS_AND_DIGITS[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[edges]


def _spans(places: np.ndarray, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of each run of hit words."""
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).reshape(-1, 2)
    return [{"start": int(places[a, 0]), "end": int(places[b - 1, 1])} for a, b in runs]


def _scan(windows, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for window, items in windows.value.items():
            automaton.add_word(window, (window.count(" ") - 1, items))
        automaton.make_automaton()
        for batch in blocks(batches, text):
            rows = []
            again = "spans" in batch.schema.names
            known = batch.select(["items", "spans"]).to_pylist() if again else [{"items": [], "spans": []}] * batch.num_rows
            batch = batch.drop_columns(["n_words", "n_hit", "items", "spans"]) if again else batch
            for original, before in zip(batch[text].to_pylist(), known):
                words = words_of(original)
                normal = f" {b' '.join(words).decode('latin-1')} "
                found = list(automaton.iter(normal)) if words and len(automaton) else []
                items, spans, n_hit = set(before["items"]), before["spans"], 0
                if found or spans:
                    spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 32)
                    ends = np.searchsorted(spaces, [end for end, _ in found])
                    steps = np.zeros(len(words) + 1, np.int64)
                    for end, (_, (length, named)) in zip(ends, found):
                        steps[end - length] += 1
                        steps[end] -= 1
                        items |= named
                    places = _word_places(original)
                    for span in spans:
                        steps[np.searchsorted(places[:, 0], span["start"])] += 1
                        steps[np.searchsorted(places[:, 0], span["end"])] -= 1
                    hit = np.cumsum(steps[:-1]) > 0
                    n_hit, spans = int(hit.sum()), _spans(places, hit)
                rows.append((len(words), n_hit, sorted(items), spans))
            columns = zip(*rows)
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, t) for c, t in zip(columns, types))],
                [*batch.schema.names, "n_words", "n_hit", "items", "spans"],
            )

    return run


def find_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    width: int = 10, most_windows: int = MOST_WINDOWS,
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words within benchmark passages), ``items`` and ``spans``.

    ``items`` has the sorted ids of the benchmark texts found, as strings, and
    ``spans`` the passages as character offsets, ends excluded. These four
    replace columns of the same name.
    """
    spark = documents.sparkSession
    kept = found = documents.drop("n_words", "n_hit", "items", "spans")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    for part, windows in enumerate(benchmark_windows(benchmark, item, item_text, width, most_windows)):
        if part:  # saved, so that a task holds one automaton at a time
            saved = f"{new_workspace(spark, 'passages')}/part"
            found.write.parquet(saved)
            found = spark.read.schema(found.schema).parquet(saved)
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(windows), text), f"{fields}, {RESULT}")
    return found
