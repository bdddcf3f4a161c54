"""Licence notices as published, and URLs and short texts that were once judged or packed badly."""

from __future__ import annotations

import os

from ledgerlens.llm.license_scan import find_licenses
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.url_filter import UNWANTED, judge_urls

GNU = """    This {what} is free software{mark} you can redistribute it and/or modify
    it under the terms of the GNU {name} as published by
    the Free Software Foundation{comma} either version {version} of the License, or
    (at your option) any later version.

    This {what} is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY."""
BSD = """Copyright (c) 2020, A Person
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = {
    "GPL-2.0-or-later": GNU.format(what="program", mark=";", name="General Public License", comma=";", version=2),
    "GPL-3.0-or-later": GNU.format(what="program", mark=":", name="General Public License", comma=",", version=3),
    "LGPL-2.1-or-later": GNU.format(what="library", mark=";", name="Lesser General Public License", comma=";", version=2.1),
    "AGPL-3.0-or-later": GNU.format(what="program", mark=":", name="Affero General Public License", comma=",", version=3),
    "BSD-2-Clause": BSD,
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n   TERMS",
    "GPL-3.0": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n",
    "Proprietary": "Copyright 2020 A Company. All rights reserved.",
}


def test_published_notices_are_recognised(spark):
    rows = find_licenses(spark.createDataFrame(list(NOTICES.items()), "doc_id string, text string")).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(k, k) for k in NOTICES}


def test_harmless_hosts_pass_and_rules_fit_as_without_an_index(spark):
    harmless = ["hardwarezone.com.sg", "www.gamblingcommission.gov.uk", "steroids.nih.gov", "pixel.net", "rx.net", "tracker.io"]
    unwanted = ["onlinecasino.net", "best-bet24.com", "warez.cc", "buypillsonline.biz", "adserver.x.com", "www.xxx.net", "pixel.adsite.com"]
    urls = [f"http://{h}/a" for h in harmless + unwanted] + [f"https://{a}{b}.org/{c}" for a in ("bet", "x", "porn") for b in ("ter", "hub") for c in ("cart", "")]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame([(u, u) for u in urls], "page_id string, url string"), UNWANTED).collect()}
    assert [got[f"http://{h}/a"] for h in harmless] == ["allow"] * len(harmless)
    assert [got[f"http://{h}/a"] for h in unwanted] == ["block"] * len(unwanted)
    import re

    assert got == {u: "block" if any(re.match(r.pattern, u.split("://")[1], re.S) for r in UNWANTED) else "allow" for u in urls}


def test_short_texts_fill_few_sequences(spark):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "'' AS text").repartition(3)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, tokenizer, 2).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 10_000 and max(r.offset for r in rows) < 4096
    assert len({r.sequence_id for r in rows}) <= 4
