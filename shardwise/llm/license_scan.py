"""License detection: known sentences are recognised first, then rules over their order."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardwise.sources.tables import read_table

# Sentences of public licences and of the notices that name them. Where a
# sentence has a slot for a name, only its fixed part is listed.
SENTENCES = {
    "apache-licensed-under": "Licensed under the Apache License, Version 2.0",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-as-is": 'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-3-named": "licensed under the GNU General Public License, version 3",
    "gpl-2-named": "licensed under the GNU General Public License, version 2",
    "lgpl-3-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-2.1-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-named": "licensed under the GNU Lesser General Public License, version 3",
    "lgpl-2.1-named": "licensed under the GNU Lesser General Public License, version 2.1",
    "agpl-3-free": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-named": "licensed under the GNU Affero General Public License, version 3",
    "epl-2": "under the terms of the Eclipse Public License 2.0",
    "epl-v2": "under the terms of the Eclipse Public License v2.0",
    "epl-v-2": "under the terms of the Eclipse Public License v. 2.0",
    "epl-v1": "under the terms of the Eclipse Public License v1.0",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "boost-named": "Distributed under the Boost Software License, Version 1.0.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    "mpl-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4-named": "licensed under CC BY 4.0",
    "cc-by-sa-4-named": "licensed under CC BY-SA 4.0",
    "cc-by-nc-4-named": "licensed under CC BY-NC 4.0",
    "cc0-named": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}

# Licence (SPDX identifier) and the sentences that state it, in their order.
RULES = [
    ("Apache-2.0", ["apache-licensed-under"]),
    ("Apache-2.0", ["apache-licensed-under", "apache-compliance", "apache-copy", "apache-as-is"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant", "isc-as-is"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("GPL-2.0-or-later", ["gpl-2-free", "gpl-warranty"]),
    ("GPL-3.0-only", ["gpl-3-named"]),
    ("GPL-2.0-only", ["gpl-2-named"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-free"]),
    ("LGPL-3.0-only", ["lgpl-3-named"]),
    ("LGPL-2.1-only", ["lgpl-2.1-named"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("AGPL-3.0-only", ["agpl-3-named"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-2.0", ["epl-v2"]),
    ("EPL-2.0", ["epl-v-2"]),
    ("EPL-1.0", ["epl-v1"]),
    ("Unlicense", ["unlicense-free"]),
    ("BSL-1.0", ["boost-named"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-as-is"]),
    ("MPL-2.0", ["mpl-subject"]),
    ("CC-BY-4.0", ["cc-by-4-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-named"]),
    ("CC0-1.0", ["cc0-named"]),
]

BREAKS = re.compile(r"[\W_]+")

# A tag names licences itself: SPDX-License-Identifier: (MIT OR GPL-2.0+ WITH some-exception)
TAG = "spdx-identifier"
NAME = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?"
TAGS = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*[ \t]*{NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{NAME})*)", re.IGNORECASE)
TAGGED = re.compile(rf"(WITH[ \t]+)?\b({NAME})", re.IGNORECASE)
SPELLINGS = {name.lower(): name for name, _ in RULES}


def normalised(text: str) -> str:
    """Lower-cased words with one space around each; punctuation, comment marks and line breaks are gone."""
    return f" {BREAKS.sub(' ', text.lower()).strip()} "


@lru_cache(maxsize=1)
def sentence_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for name, sentence in SENTENCES.items():
        words = normalised(sentence)
        finder.add_word(words, (name, len(words)))
    finder.make_automaton()
    return finder


def known_sentences(text: str) -> list[tuple[int, str]]:
    """Start in the normalised text and identifier of every known sentence, in text order."""
    return sorted((end + 1 - length, name) for end, (name, length) in sentence_finder().iter(normalised(text)))


def tagged_licenses(text: str) -> list[str]:
    """Every licence that an SPDX tag names; GNU licences with their present names, exceptions left out."""
    found = []
    for tag in TAGS.findall(text):
        for exception, name in TAGGED.findall(tag):
            if exception or name.upper() in ("AND", "OR"):
                continue
            if re.fullmatch(r"[AL]?GPL-[\d.]+\+?", name, re.IGNORECASE):
                name = name[:-1] + "-or-later" if name.endswith("+") else name + "-only"
            found.append(SPELLINGS.get(name.rstrip("+").lower(), name))
    return found


def stated_licenses(sentences: list[str]) -> list[tuple[str, int, int]]:
    """``(licence, first sentence, number of sentences)`` by the longest rule at each place, from left to right.

    A single sentence states nothing right after a later one of the same licence
    that no rule took: those are out of order.
    """
    found, at, loose = [], 0, None
    while at < len(sentences):
        fitting = [(len(rule), name) for name, rule in RULES if sentences[at : at + len(rule)] == rule]
        length, name = max(fitting, default=(1, None))
        if length == 1 and any(loose in rule[1:] and rule[0] == sentences[at] for _, rule in RULES):
            name = None
        if name:
            found.append((name, at, length))
        loose = None if name else sentences[at]
        at += length
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, license, n_statements, sentences`` for every licence that a document states.

    ``license`` is an SPDX identifier, ``n_statements`` how often rules for it
    match, and ``sentences`` the identifiers of the sentences in its longest
    match. A rule needs its known sentences in order, with no other known
    sentence between them; other text may stand between. Letters' case, line
    breaks, comment marks and punctuation don't matter. Whole texts are read.

    Null and empty texts, and those without a rule's sentences, give no row. Rows
    that repeat a ``doc_id`` are scanned each. Other columns are ignored, and an
    empty table gives an empty result.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                names = [name for _, name in known_sentences(text)]
                matches = stated_licenses(names) + [(license, len(names), 1) for license in tagged_licenses(text)]
                names.append(TAG)
                for license in sorted({name for name, _, _ in matches}):
                    own = [(length, -at) for name, at, length in matches if name == license]
                    length, at = max(own)
                    rows.append((doc_id, license, len(own), names[-at : length - at]))
            yield pd.DataFrame(rows, columns=["doc_id", "license", "n_statements", "sentences"]).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("text is not null").mapInPandas(scan, "doc_id long, license string, n_statements int, sentences array<string>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document states."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
