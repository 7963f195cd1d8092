from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm.line_dedup import comparable, drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string"


def test_one_line_of_each_group_stays(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    line = lambda: " ".join(word() for _ in range(40))
    notice, lone = line(), [line() for _ in range(30)]
    edited = [notice.replace(notice.split()[k], word(), 1) for k in range(0, 40, 2)]
    rows = [(k, f"{lone[k]}\nshort line\n{edited[k % 20] if k % 3 else notice.upper()}") for k in range(30)]
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()}
    assert got[0].text == rows[0][1] and (got[0].n_lines, got[0].n_dropped) == (3, 0)
    for k in range(1, 30):
        assert got[k].text == lone[k] and got[k].n_dropped == 2


def test_odd_rows(spark):
    long = "a line that is long enough to be compared with others of its kind"
    rows = [(2, f"{long}\n{long}"), (2, f"{long}\n{long}"), (5, long), (None, long), (7, None), (8, ""), (9, "日本語" * 40), (9, "x" * 300_000)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = sorted((str(r.doc_id), r.text, r.n_dropped) for r in drop_repeated_lines(df).where("doc_id < 9 or doc_id is null").select("doc_id", "text", "n_dropped").fillna("null").collect())
    assert got == [("2", long, 1), ("2", long, 1), ("5", "", 1), ("7", "null", 0), ("8", "", 0), ("None", "", 1)]
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_spacing_and_case_do_not_tell_lines_apart(spark):
    lines = ["a b c", " A  b\tc ", "a\tb c\r", "\x0ba \f b c", "a b  c", "a\tB\tc"]
    found = spark.createDataFrame([(line,) for line in lines], "line string").select(comparable(F.col("line")).alias("line"))
    assert {r.line for r in found.collect()} == {"a b c"}


def test_small_edits_in_short_lines_and_in_text_without_spaces(spark):
    notice = "the town library will be closed on monday for repairs"
    japanese = "図書館の開館時間は平日の午前九時から午後八時までで土曜日と日曜日は午後五時に閉まりますのでご来館の際はお気をつけください"
    rows = [(1, notice), (2, notice[:-1]), (3, japanese), (4, "※" + japanese)]
    got = drop_repeated_lines(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: r.n_dropped for r in got} == {1: 0, 2: 1, 3: 0, 4: 1}


def test_short_lines_are_compared_and_blank_ones_stay(spark):
    rows = [(1, "Menu\n\nok\n \nunlike"), (2, "menu\n\nOK\n \nother"), (3, "men\n\t\nok!")]
    got = drop_repeated_lines(spark.createDataFrame([(*r, None) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "\n \nother", 3: rows[2][1]}


def test_a_lower_similarity_finds_its_pairs(spark):
    rng = random.Random(9)
    some = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    starts = [some(60) for _ in range(15)]
    rows = [(k, starts[k % 15] + some(22), None) for k in range(30)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), similarity=0.5).collect()
    assert {r.doc_id for r in got if r.n_dropped} == set(range(15, 30))
