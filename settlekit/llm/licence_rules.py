"""Licences named or quoted in documents, by sentence rules.

A text is read as sentences. Each sentence that licences are known to consist
of has an identifier, and a licence is recognised by a rule: the identifiers
that must follow each other. Longer rules come first, so that a full licence
is not reported as a mere mention."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.common import texts, with_null_ids

# Names of licences as notices write them, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT Licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["Boost Software License, version 1.0", "Boost Software License 1.0"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
}

# Licences of the GNU project: identifier, name and versions.
GNU = [("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
       ("AGPL", "Affero General Public License", ("3.0",))]
for short, name, releases in GNU:
    for release in releases:
        said = {release, release.removesuffix(".0")}
        plain = [form.format(v) for v in sorted(said) for form in (
            f"GNU {name}, version {{}}", f"GNU {name} v{{}}", f"GNU {name} {{}}", f"GNU {short} v{{}}", f"GNU {short}v{{}}",
            f"{short} version {{}}", f"{short} v{{}}", f"{short}v{{}}")]
        NAMES[f"{short}-{release}"] = plain
        NAMES[f"{short}-{release}-only"] = [f"{n} only" for n in plain]
        NAMES[f"{short}-{release}-or-later"] = [f"{n} {more}" for n in plain for more in ("or later", "or any later version")]

# Creative Commons licences: identifier and names.
COMMONS = {
    "BY": ["Attribution"], "BY-SA": ["Attribution-ShareAlike"], "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"], "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
for short, names in COMMONS.items():
    for release in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{short}-{release}"] = [f"CC {short} {release}"] + [
            f"Creative Commons {name} {release}{port}" for name in names
            for port in ("", " License", " International License", " Unported License", " International Public License")]

# Sentences of licence texts and file headers, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gnu-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}

# Sentences that must follow each other, for each licence. A full text may end
# with a sample of the notice to put into files, which belongs to it.
RULES = [
    ("GPL-3.0", ["gpl-3-title", "gpl-3-later", "gnu-no-warranty"]),
    ("GPL-2.0", ["gpl-2-title", "gpl-2-later", "gnu-no-warranty"]),
    ("AGPL-3.0", ["agpl-3-title", "agpl-3-later", "gnu-no-warranty"]),
    ("Apache-2.0", ["apache-title", "apache-use", "apache-copy"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-use", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl-3-later", "gnu-no-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-later", "gnu-no-warranty"]),
    ("GPL-2.0-only", ["gpl-2-only", "gnu-no-warranty"]),
    ("AGPL-3.0-or-later", ["agpl-3-later", "gnu-no-warranty"]),
    ("MPL-2.0", ["mpl-2", "mpl-2-copy"]),
    ("ISC", ["isc-grant"]), ("Apache-2.0", ["apache-use"]), ("MPL-2.0", ["mpl-2"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]), ("GPL-2.0-or-later", ["gpl-2-later"]), ("GPL-2.0-only", ["gpl-2-only"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("Zlib", ["zlib-as-is", "zlib-grant"]), ("Unlicense", ["unlicense-domain"]), ("BSL-1.0", ["boost-title"]),
    ("GPL-3.0", ["gpl-3-title"]), ("GPL-2.0", ["gpl-2-title"]), ("LGPL-2.1", ["lgpl-2-title"]),
    ("LGPL-3.0", ["lgpl-3-title"]), ("AGPL-3.0", ["agpl-3-title"]), ("Apache-2.0", ["apache-title"]),
    *[(licence, [f"names-{licence}"]) for licence in NAMES],
]
# A text that follows its licence's name belongs to it.
RULES = [(licence, [f"names-{licence}", *rule]) for licence, rule in RULES if len(rule) > 1] + RULES

# Code points that may lie between two sentences of a rule, and between the
# title of a full text and the sample at its end.
GAP = 2_000
FULL_TEXT = 60_000

# Every known sentence holds one of these; texts with none are not read.
CUES = r"(?i)licen[cs]e|permi(ssion|tted)|redistribut|warrant|copyright|mpl|\bCC|GNU|SPDX|(ed|able)\W+under\W|'as-is'|unencumbered"


def normalised(sentence: str) -> str:
    """A sentence without case, punctuation and line breaks."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


# A licence's name may be a sentence of its own, as in a heading.
KNOWN = {normalised(form.format(name)): f"names-{licence}"
         for licence, names in NAMES.items() for name in names for form in ("{}", "The {}")}
KNOWN |= {normalised(s): key for key, s in SENTENCES.items()}
BREAK = re.compile(r"\n|(?<=[.;:!?])\s+")
WORD = re.compile(r"[a-z0-9]+")
LONGEST = max(s.count(" ") + 1 for s in KNOWN)
OPENINGS = {" ".join(s.split()[:2]) for s in KNOWN}

# Other sentences name a licence after one of these phrases, by its name or
# identifier. Several may be joined by "or" and the like.
SPACE = r"[\W_]{1,40}"
ARTICLES = rf"(?:(?:the|a|an|either|both|terms|conditions|of|and){SPACE})*"
INTRODUCED = re.compile(
    rf"(?i)\b(?:(?:licen[cs]ed|released|distributed|redistributed|available|published|provided|offered|"
    rf"covered|shared){SPACE}under|SPDX-License-Identifier){SPACE}{ARTICLES}")
DENIED = re.compile(r"(?i)\b(?:not|never)\s+$")
JOINED = re.compile(rf"(?i){SPACE}(?:or|and){SPACE}{ARTICLES}")
NAMED = {normalised(name): f"names-{licence}" for licence, names in NAMES.items() for name in [licence, *names]}
NAME = re.compile("(?i)(?:" + "|".join(SPACE.join(n.split()) for n in sorted(NAMED, key=len, reverse=True)) + r")(?![.-]?\w)")


def named(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Licences that the sentences between two places name: identifier, start
    and end of the phrase."""
    for phrase in INTRODUCED.finditer(text, start, end):
        more = None if DENIED.search(text[max(0, phrase.start() - 10):phrase.start()]) else phrase
        while more and (name := NAME.match(text, more.end(), end)):
            yield NAMED[normalised(name[0])], phrase.start(), name.end()
            more = JOINED.match(text, name.end(), end)


def sentences(text: str) -> list[tuple[str, int, int]]:
    """Sentences with an identifier in text order: identifier, start and end.
    Known sentences begin and end where a line or sentence does and may run
    over several lines. All others are searched for names of licences."""
    ends = [*(m.start() for m in BREAK.finditer(text)), len(text)]
    starts = [0, *(m.end() for m in BREAK.finditer(text))]
    words = [WORD.findall(text[a:b].lower()) for a, b in zip(starts, ends)]
    found, i, read = [], 0, 0
    while i < len(words):
        run, best, j = [], None, i
        while words[i] and j < len(words) and len(run) + len(words[j]) <= LONGEST:
            run = run + words[j]
            if len(run) > 1 and " ".join(run[:2]) not in OPENINGS:
                break
            if key := KNOWN.get(" ".join(run)):
                best = (key, starts[i], ends[j], j)
            j += 1
        if best:
            found += [*named(text, read, best[1]), best[:3]]
            read = best[2]
        i = best[3] + 1 if best else i + 1
    return [*found, *named(text, read, len(text))]


def licences(text: str) -> list[tuple[str, str, int, int]]:
    """Licences in a text: identifier, the rule's sentences, start and end.
    A sentence belongs to one licence only, and the sentences of a rule lie
    near each other."""
    left, out = sentences(text), []
    for licence, rule in RULES:
        at, gap = 0, FULL_TEXT if rule[0].endswith("-title") else GAP
        while at + len(rule) <= len(left):
            part = left[at:at + len(rule)]
            if [k for k, _, _ in part] == rule and all(b[1] - a[2] <= gap for a, b in zip(part, part[1:])):
                out.append((licence, " ".join(rule), part[0][1], part[-1][2]))
                del left[at:at + len(rule)]
            else:
                at += 1
    return sorted(out, key=lambda r: r[2:])


def scan(docs: DataFrame) -> DataFrame:
    """One row per licence found in the whole texts of ``docs`` (doc_id, text):
    doc_id, licence (SPDX identifier), rule, and the code points where its
    sentences start and end. Texts without one, null and empty texts have no
    row; repeated rows are scanned each on their own."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(doc, *found) for doc, text in zip(b["doc_id"], b["text"]) for found in licences(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "rule", "start", "end"])

    rows = texts(docs).withColumn("text", F.col("text").cast("string")).where(F.col("text").rlike(CUES))
    return with_null_ids(rows.mapInPandas(run, "doc_id long, licence string, rule string, start long, end long"))
