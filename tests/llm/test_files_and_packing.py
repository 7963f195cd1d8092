"""Round trips of WARC archives and token files, and packing against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer
from tessera.llm import packing, token_files, tokens, warc
from tessera.llm.tokens import Encoder, read_tokenizer

NAME = "word_bpe_49k.json"


def odd_texts():
    rng = random.Random(6)
    some = lambda: " ".join(rng.choice(["The", "cat's", "naïve", "x9y", "don't,", "Ωmega!!", "<|endoftext|>", "a\u00a0b", "ΑΣ", "e\u0301t"]) for _ in range(rng.randint(1, 300)))
    return [None, "", " ", "\n\n", "word " * 30_000, "z" * 20_000, *(some() for _ in range(30)), "same", "same"]


def test_ids_equal_those_of_whole_texts():
    texts = [t or "" for t in odd_texts()]
    plain = Tokenizer.from_str(read_tokenizer(NAME)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(read_tokenizer(NAME)).encode(texts)] == [x.ids for x in plain]


def test_a_text_with_more_parts_than_are_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 50)
    texts = ["one two three", "three " + " ".join(map(str, range(200))), "two three four"]
    encoder = Encoder(read_tokenizer(NAME))
    plain = Tokenizer.from_str(read_tokenizer(NAME)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder.encode([t])[0], "<u4").tolist() for t in texts] == [x.ids for x in plain]


def test_warc_round_trip(spark, scratch):
    pages = [(k, f"http://h/{k} x\r\n", ("é<p>\r\n\r\nWARC/1.1\r\n" * (k * 40)) + str(k)) for k in range(12)]
    pages += [(50, None, None), (51, "u", ""), (52, "u", pages[3][2]), (None, "u", pages[3][2]), (3, "again", pages[3][2]), (60, "u", "y" * 400_000)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    warc.write_archives(df, f"{scratch}/warc", segment_bytes=500)
    got = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert len(got) == len(pages)
    for r in got:
        payload = next((h or "").encode() for k, _, h in pages if k == r.page_id)
        assert r.payload_bytes == len(payload) and r.payload_digest == warc.digest(payload)
        assert (r.record_type, r.refers_to) == {51: ("revisit", 50), 52: ("revisit", 3), None: ("revisit", 3)}.get(r.page_id, ("response", None))
        assert r.payload == (payload if r.record_type == "response" else None)
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_code_lengths_are_limited_and_decode():
    rng = np.random.default_rng(1)
    counts = (1e9 / np.arange(1, 3001) ** 3).astype(np.int64) + 1
    for limit in (12, 20):
        lengths = token_files.code_lengths(counts, limit)
        assert lengths.max() <= limit and np.sum(0.5 ** lengths) == 1
        ids = rng.integers(0, 3000, 10_000)
        bits, checkpoints = token_files.encode_ids(ids, lengths, token_files.canonical_codes(lengths))
        assert (token_files.decode_ids(bits, checkpoints, len(ids), token_files.decoding_table(lengths)) == ids).all()
    with pytest.raises(ValueError):
        token_files.code_lengths(counts, 8)


def test_token_files_and_packing_hold_every_token(spark, scratch):
    texts = odd_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, start string").repartition(3)
    ids = [[*x.ids, 1] for x in Tokenizer.from_str(read_tokenizer(NAME)).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    token_files.write_token_files(docs, f"{scratch}/ids", read_tokenizer(NAME))
    stored = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.id)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in stored] == ids
    assert [r.start for r in stored] == [sum(map(len, ids[:k])) for k in range(len(ids))]

    pieces = packing.pack_documents(docs, read_tokenizer(NAME), capacity=64).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in pieces) == [
        (k, n, n * 64, len(x[n * 64 : n * 64 + 64])) for k, x in enumerate(ids) for n in range(-(-len(x) // 64))
    ]
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= 1.02 * sum(map(len, ids)) / 64 + 1
    empty = docs.limit(0)
    assert packing.pack_documents(empty, read_tokenizer(NAME)).count() == 0
    token_files.write_token_files(empty, f"{scratch}/no-ids", read_tokenizer(NAME))
    assert token_files.read_token_files(spark, f"{scratch}/no-ids").count() == 0
