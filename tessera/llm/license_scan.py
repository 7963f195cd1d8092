"""Licence notices in documents, by diagonal voting on word runs.

Every run of ``RUN`` words of every text is hashed and joined to the positions
of equal runs in a table of notices. A match at word ``p`` of the text and word
``q`` of a notice lies on diagonal ``p - q``. A copied notice puts many matches
on one diagonal, and one with a few words put in or left out on neighbouring
ones, which are merged. A group of diagonals is a finding if it covers enough
words of the notice, and if the place it names in the text sets the same conditions
as the notice: "Attribution-NonCommercial" is no copy of "Attribution", however
alike the rest. Short fixed phrases are counted besides, with their places.

The notice table is small and fixed, so it is broadcast. A text's findings come
from its own matches alone, and the matches are grouped by text, so no group
grows with the corpus.

Rows: a null or empty text has no words, no places and a score of 0. Repeated
rows get equal results; columns other than the two named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS_AND_DIGITS, blocks, hash_words, shingles, utf8

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words that alter the licence around them, with the condition or family they stand for.
CONDITIONS = {
    "nc": "nc", "noncommercial": "nc", "commercial": "nc",
    "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd",
    "sa": "sa", "sharealike": "sa", "alike": "sa",
    "lesser": "lesser", "affero": "affero",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
)

#: Notices as projects print them, by label.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    *[
        (label, notice.format(name))
        for label, name in (
            ("gpl", "General Public License"), ("lgpl", "Lesser General Public License"), ("agpl", "Affero General Public License")
        )
        for notice in ("This work is licensed under the GNU {}, version 3", _GNU_NOTICE)
    ],
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/",
    ),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means",
    ),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    *[
        (f"cc-by{code}".lower(), notice)
        for code, name in (
            ("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", "-NoDerivatives"),
            ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
        for notice in (
            f"Licensed under CC BY{code} {version}",
            f"This work is licensed under a Creative Commons Attribution{name} {version} {scope} License",
        )
    ],
]

RUN = 4
#: Neighbouring diagonals of one notice that lie at most so far apart are merged.
DRIFT = 3
#: Share of a notice's words that a finding must cover.
LEAST_SHARE = 0.7

_SCANNED = (
    "id long, print long, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, runs array<long>, "
    "conditions array<struct<at: long, name: string>>"
)


def _hashes(texts: list[str]) -> list[np.ndarray]:
    hashes, at = hash_words(*utf8(pa.array(texts, pa.string())), LETTERS_AND_DIGITS)
    return [hashes[i:j] for i, j in zip(at, at[1:])]


def _conditions(words: np.ndarray, names: dict[int, str]) -> list[dict[str, int | str]]:
    """The places in ``words`` that hold a word of ``CONDITIONS``, which ``names`` has by hash."""
    places = np.flatnonzero(np.isin(words, np.fromiter(names, np.uint64)))
    return [{"at": int(at), "name": names[int(words[at])]} for at in places]


def _scan(phrases: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {int(word[0]): name for word, name in zip(_hashes(list(CONDITIONS)), CONDITIONS.values())}
        wanted = list(zip(_hashes(list(phrases)), phrases.values()))
        for batch in blocks(batches, "text"):
            hashes, at = hash_words(*utf8(batch["text"]), LETTERS_AND_DIGITS)
            rows = []
            for words in (hashes[i:j] for i, j in zip(at, at[1:])):
                places, labels = [], set()
                for phrase, label in wanted:
                    found = np.flatnonzero(words == phrase[0])
                    for k, word in enumerate(phrase[1:], 1):
                        found = found[found + k < len(words)]
                        found = found[words[found + k] == word]
                    places += found.tolist()
                    labels |= {label} if len(found) else set()
                runs = shingles(words, RUN).view(np.int64) if len(words) >= RUN else None
                rows.append((
                    len(words), len(places), min(places, default=None), max(places, default=None), sorted(labels), runs,
                    _conditions(words, names),
                ))
            types = [pa.int64()] * 4 + [pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.struct([("at", pa.int64()), ("name", pa.string())]))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["print"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["id", "print", "n_words", "n_base", "first_word", "last_word", "base_labels", "runs", "conditions"],
            )

    return run


def find_licenses(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """One row per document: id, ``n_words``, places of ``phrases``, labels, and the best finding's ``score``.

    ``n_base``, ``first_word`` and ``last_word`` count and bound the phrases'
    places. ``labels`` adds the notices found to ``base_labels``; ``score`` is the
    largest share of a notice's words that a finding covers, or 0.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("print")
    )
    scanned = texts.mapInArrow(_scan(phrases), _SCANNED)

    noticed = _hashes([text for _, text in notices])
    runs = [
        (int(run), n, at, len(words))
        for n, words in enumerate(noticed)
        for at, run in enumerate(shingles(words, RUN).view(np.int64))
    ]
    table = spark.createDataFrame(runs, "run long, notice int, notice_at int, notice_words int")
    matches = (
        scanned.select("id", "print", F.posexplode("runs").alias("at", "run")).join(F.broadcast(table), "run")
        .withColumn("diagonal", F.col("at") - F.col("notice_at"))
    )
    copy = ["id", "print", "notice", "notice_words"]
    diagonals = matches.groupBy(*copy, "diagonal").agg(F.collect_set("notice_at").alias("votes"))
    before = Window.partitionBy(*copy).orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(before) > DRIFT).cast("int"), F.lit(0))
    covered = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("votes")), lambda at: F.sequence(at, at + RUN - 1)
    )))
    findings = (
        diagonals.withColumn("apart", apart).withColumn("group", F.sum("apart").over(before))
        .groupBy(*copy, "group")
        .agg(
            (F.size(covered) / F.first("notice_words")).alias("share"), F.min("diagonal").alias("start"),
            (F.max("diagonal") + F.first("notice_words")).alias("end"),
        )
        .where(F.col("share") >= LEAST_SHARE)
        .groupBy("id", "print").agg(F.collect_set(F.struct("share", "notice", "start", "end")).alias("found"))
        .withColumnsRenamed({"id": "_id", "print": "_print"})
    )

    names = {int(word[0]): name for word, name in zip(_hashes(list(CONDITIONS)), CONDITIONS.values())}
    about = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(",".join(sorted({c["name"] for c in _conditions(words, names)}))).alias("conditions"))
        for (label, _), words in zip(notices, noticed)
    ])
    within = lambda f: F.filter("conditions", lambda c: (c["at"] >= f["start"]) & (c["at"] < f["end"]))
    stated = lambda f: F.array_join(F.array_sort(F.array_distinct(within(f)["name"])), ",")
    verified = F.filter("found", lambda f: stated(f) == F.get(about, f["notice"])["conditions"])
    added = F.transform("verified", lambda f: F.get(about, f["notice"])["label"])
    every = F.array_sort(F.array_union("base_labels", F.coalesce(added, F.array().cast("array<string>"))))
    return (
        scanned.drop("runs")
        .join(findings, F.col("id").eqNullSafe(F.col("_id")) & (F.col("print") == F.col("_print")), "left")
        .withColumn("verified", verified)
        .select(
            F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word",
            F.array_join("base_labels", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
            F.coalesce(F.array_max("verified.share"), F.lit(0.0)).alias("score"),
        )
    )
