"""Recognise licences by their sentences.

A text is cut into sentences, each is normalised (lower case, words and digits
only) and looked up among known licence sentences.  The identifiers found,
taken in order, are matched against licence rules, which are sequences of such
identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as they stand in licence texts and notices.
SENTENCES = {
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-notice": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2-notice": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-2-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-2-only-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl-3-program": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "lgpl-2.1-library": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3-notice": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-3-notice": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-title": "GNU GENERAL PUBLIC LICENSE",
    "lgpl-title": "GNU LESSER GENERAL PUBLIC LICENSE",
    "agpl-title": "GNU AFFERO GENERAL PUBLIC LICENSE",
    "gpl-2-version": "Version 2, June 1991",
    "lgpl-2.1-version": "Version 2.1, February 1999",
    "gpl-3-version": "Version 3, 29 June 2007",
    "agpl-3-version": "Version 3, 19 November 2007",
    "apache-title": "Apache License",
    "apache-2-version": "Version 2.0, January 2004",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "epl-2-notice": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "public-domain": "This is free and unencumbered software released into the public domain",
    "all-rights-reserved": "All rights reserved",
}

#: Rights that are reserved in the copyright line of a licensed work too; it counts only where nothing else is stated.
RESERVED = "Proprietary"

#: Licence rules in order of precedence: the licence and the sentences that state it.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-licensed"]),
    ("GPL-3.0-or-later", ["gpl-3-notice"]),
    ("GPL-2.0-or-later", ["gpl-2-notice"]),
    ("GPL-3.0-only", ["gpl-3-work"]),
    ("GPL-2.0-or-later", ["gpl-2-program"]),
    ("GPL-2.0-only", ["gpl-2-only-program"]),
    ("GPL-3.0-or-later", ["gpl-3-program"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-library"]),
    ("LGPL-3.0-or-later", ["lgpl-3-notice"]),
    ("AGPL-3.0-or-later", ["agpl-3-notice"]),
    ("GPL-2.0", ["gpl-title", "gpl-2-version"]),
    ("GPL-3.0", ["gpl-title", "gpl-3-version"]),
    ("LGPL-2.1", ["lgpl-title", "lgpl-2.1-version"]),
    ("LGPL-3.0", ["lgpl-title", "gpl-3-version"]),
    ("AGPL-3.0", ["agpl-title", "agpl-3-version"]),
    ("Apache-2.0", ["apache-title", "apache-2-version"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("EPL-2.0", ["epl-2-notice"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("Unlicense", ["public-domain"]),
    (RESERVED, ["all-rights-reserved"]),
]

#: A sentence ends with one of these marks before a space; "v. 2.0" goes on.
_END = r"(?<=[.!?:])(?<!\bv\.)\s+"


def normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def known_sentences(docs: DataFrame, sentences: dict[str, str]) -> DataFrame:
    """``id, body, wrapped, at, block, sentence``: each known sentence and its place in the document.

    A line end closes a sentence.  Where a line ends in the middle of one, the
    text is read a second time with line ends as spaces (``wrapped``), which
    finds sentences that run over several lines.  ``block`` is the sentence of
    the second reading that holds this one, a position that both readings share.
    """
    known = docs.sparkSession.createDataFrame(list(sentences.items()), "sentence string, words string")
    known = known.select("sentence", normalised(F.col("words")).alias("words"))
    blocks = F.split("text", rf"{_END}|\n(?=[^\S\n]*\n)", -1)
    lines = F.flatten(F.transform("blocks", lambda x, i: F.transform(
        F.split(x, "\n", -1), lambda line: F.struct(i.alias("block"), line.alias("part")))))
    by_line = F.struct(F.lit(False).alias("wrapped"), lines.alias("parts"))
    unwrapped = F.struct(F.lit(True).alias("wrapped"), F.transform(
        "blocks", lambda x, i: F.struct(i.alias("block"), x.alias("part"))).alias("parts"))
    wraps = F.col("text").rlike(r"[^.!?:\s]\s*\n")
    split = docs.select("id", "body", blocks.alias("blocks"), wraps.alias("wraps"))
    readings = split.select("id", "body", F.explode(F.when(F.col("wraps"), F.array(by_line, unwrapped)).otherwise(F.array(by_line))).alias("r"))
    parts = readings.select("id", "body", "r.wrapped", F.posexplode("r.parts").alias("at", "p")).select(
        "id", "body", "wrapped", "at", "p.block", "p.part")
    return parts.withColumn("words", normalised(F.col("part"))).join(F.broadcast(known), "words").drop("words", "part")


def find_licenses(docs: DataFrame, rules: list[tuple[str, list[str]]] | None = None,
                  sentences: dict[str, str] | None = None, max_gap: int = 2,
                  id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence statement: ``id``, ``license``, ``first_sentence``, ``last_sentence``, ``wrapped``.

    Sentences are counted from 0.  Up to ``max_gap`` other sentences, such as
    item numbers, may stand between two sentences of a rule.  Where matches
    overlap, the earlier rule wins.  ``RESERVED`` is reported only for documents
    that state no other licence.  A statement that is found with and without
    line ends counts once.  A null or empty text states nothing; rows that
    agree in id and text are reported once.
    """
    rules, sentences = rules or RULES, sentences or SENTENCES
    spark: SparkSession = docs.sparkSession
    rows = [(k, name, ids, ids[0], len(ids)) for k, (name, ids) in enumerate(rules)]
    table = spark.createDataFrame(rows, "rule int, license string, ids array<string>, sentence string, n int")
    keyed = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("body"), F.col(text).alias("text"))
    found = known_sentences(keyed.filter(F.col("text").isNotNull()), sentences).distinct()
    order = Window.partitionBy("id", "body", "wrapped").orderBy("at")
    ahead = order.rowsBetween(0, max(len(ids) for _, ids in rules) - 1)
    sequences = found.select(
        "*", F.collect_list("sentence").over(ahead).alias("next"), F.collect_list(F.struct("at", "block")).over(ahead).alias("places"))
    matches = (
        sequences.join(F.broadcast(table), "sentence")
        .filter(F.slice("next", 1, F.col("n")) == F.col("ids"))
        .withColumn("last", F.element_at("places", F.col("n"))["at"])
        .filter(F.col("last") - F.col("at") <= (F.col("n") - 1) * (max_gap + 1))
        .withColumn("place", F.explode(F.slice("places", 1, F.col("n"))))
    )
    best = F.min("rule").over(Window.partitionBy("id", "body", "wrapped", "place.at"))
    standing = (
        matches.withColumn("best", best)
        .groupBy("id", "body", "wrapped", "rule", "license", "n", F.col("at").alias("first"), "last")
        .agg(F.min("best").alias("best"), F.collect_list("place.block").alias("blocks")).filter(F.col("best") == F.col("rule"))
    )
    # a match that needs unwrapped lines goes where the same rule matches by lines at the same place
    plain = F.min("wrapped").over(Window.partitionBy("id", "body", "rule", "block"))
    placed = standing.withColumn("block", F.explode("blocks")).withColumn("plain", plain)
    once = placed.groupBy("id", "body", "wrapped", "rule", "license", "first", "last").agg(F.min("plain").alias("plain"))
    licensed = F.max(F.col("license") != RESERVED).over(Window.partitionBy("id", "body"))
    stated = once.filter(F.col("wrapped") == F.col("plain")).withColumn("licensed", licensed)
    return stated.filter(~F.col("licensed") | (F.col("license") != RESERVED)).select(
        F.col("id").alias(id), "license", F.col("first").alias("first_sentence"),
        F.col("last").alias("last_sentence"), "wrapped")
