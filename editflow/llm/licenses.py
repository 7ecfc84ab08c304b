"""Find licence statements by their sentences.

Known licence sentences have identifiers. A text's sentences are normalised (lower case,
letters and digits only) and mapped to them; the row of identifiers is then matched against
ordered rules, so a licence of several sentences is told from others that share some.
Notices that name a licence ("licensed under ...") and SPDX lines count as sentences too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from editflow.llm.tokens import whole_texts
from editflow.sources.tables import read_table

# Identifier and wording of licence sentences, as published with the licences.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted."
    ),
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
        "to whom the Software is furnished to do so, all subject to the following:"
    ),
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

# Sentences that name whoever gives the licence, normalised.
OPEN_SENTENCES = (
    ("bsd-names", re.compile(
        r"(?:neither the names? .+ nor the names of .+ may|the names? of .+ may not) be used to endorse or promote products "
        r"derived from this software without specific prior written permission"
    )),
)

# Licence and its sentences in order; the first rule that matches at a sentence wins.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-grant", "apache-condition")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
)

# A sentence ends with a mark before white space, or with a blank line; "v. 2.0", the parts of the GNU
# grant and "Inc. nor" stay together.
SENTENCE_END = re.compile(
    r"(?<=[.;:!?])(?<!\bv\.)\s++(?![*#/;\s-]*(?:you\s+can\s+redistribute|(?:either\s+)?version\s|nor\s))|\n\s*\n"
)
# Begins the identifier of a sentence that names its licence.
NAMES = "names "
LINE_END = re.compile(r"\n")
OTHER = re.compile(r"[\W_]+")
LIST_MARK = re.compile(r"(?:\d+|[a-z]) ")
# Every sentence looked for holds one of these; other texts need no reading by sentences.
HINT = re.compile(
    r"licen[cs]|permi[st]|copyright|unencumbered|(?:released|distributed|published|available|dedicated)[\W_]+under", re.IGNORECASE
)

# Names of licences in normalised sentences.
GNU = r"(?:gnu )?(?:(?P<kind>lesser |library |affero )?general public licen[sc]e|(?P<short>[la]?gpl))"
VERSION = r"(?:version |v )?v?(?P<version>[123](?: [01])?)"
CREATIVE_COMMONS = (
    r"(?:creative commons attribution|cc by)(?P<nc> non ?commercial| nc)?(?P<more> share ?alike| sa| no ?deriv(?:ative)?s| nd)?"
    r" (?P<cc>[1-4] [05])(?: international| unported| generic)?"
)
NAMED = (
    ("MIT", r"(?:mit|expat)"), ("ISC", "isc"), ("Unlicense", "unlicense"),
    ("Apache-2.0", r"apache(?: software)?(?: licen[sc]e)? (?:version |v )?v?2(?: 0)?"),
    ("MPL-2.0", r"(?:mozilla public licen[sc]e|mpl) (?:version |v )?v?2 0"),
    ("BSD-3-Clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    ("BSD-2-Clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSL-1.0", r"(?:boost software licen[sc]e|bsl)(?: (?:version |v )?v?1 0)?"),
    ("EPL-1.0", r"(?:eclipse public licen[sc]e|epl) (?:version |v )?v?1 0"),
    ("EPL-2.0", r"(?:eclipse public licen[sc]e|epl) (?:version |v )?v?2 0"),
    ("CC0-1.0", r"(?:cc0|creative commons (?:cc0|zero))(?: v?1 0)?(?: universal)?(?: public domain dedication)?"),
)
NOTICE = re.compile(
    r"\b(?:licen[sc]ed|released|distributed|published|available|dedicated) under (?:the )?(?:terms of )?(?:the )?(?:a )?(?:"
    + "|".join(f"(?P<n{i}>{name})" for i, (_, name) in enumerate(NAMED))
    + rf"|(?P<gnu>{GNU} {VERSION})(?P<later> or (?:at your option )?(?:any )?later(?: version)?)?(?: only)?|{CREATIVE_COMMONS})"
    r"(?: public)?(?: licen[sc]e)?(?: (?:see|to view|which|as) .*)?$"
)
# Before a notice's verb: the licence does not apply.
DENIED = re.compile(r"\b(?:not|never|no longer|cannot|(?:is|are|was|were|ca|wo)n t)(?: \w+){0,2} $")
GNU_GRANT = re.compile(
    rf"\bfree software you can redistribute it and or modify it under the terms of the {GNU}(?: {VERSION})?"
    r" as published by the free software foundation(?:(?: either)? version (?P<either>[123](?: [01])?) of the licen[sc]e)?"
    r"(?P<later> or at your option any later version)?$"
)
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]*[A-Za-z0-9.+)])")


def normalise(sentence: str) -> str:
    return OTHER.sub(" ", sentence.lower()).strip()


KNOWN = {normalise(wording): name for name, wording in SENTENCES.items()}


def known_sentence(sentence: str) -> str | None:
    """Identifier of a normalised sentence; the number or letter of a list item may stand before it."""
    for wording in (sentence, LIST_MARK.sub("", sentence, count=1) if LIST_MARK.match(sentence) else ""):
        if name := KNOWN.get(wording):
            return name
        if "be used to endorse" in wording:
            return next((name for name, pattern in OPEN_SENTENCES if pattern.fullmatch(wording)), None)
    return None


def gnu_licence(found: re.Match, version: str) -> str:
    letter = (found["kind"] or found["short"] or "")[:1].upper().replace("G", "")
    number = version.replace(" ", ".") if " " in version else f"{version}.0"
    return f"{letter}GPL-{number}-{'or-later' if found['later'] else 'only'}"


def named_licence(sentence: str) -> str | None:
    """The licence that a normalised sentence names as the one that applies."""
    if found := GNU_GRANT.search(sentence):
        version = found["either"] or found["version"]
        return gnu_licence(found, version) if version else None
    found = NOTICE.search(sentence)
    if not found or DENIED.search(sentence, max(0, found.start() - 100), found.start()):
        return None
    if found["gnu"]:
        return gnu_licence(found, found["version"])
    if found["cc"]:
        more = {"": "", "s": "-SA", "n": "-ND"}[(found["more"] or "").strip()[:1]]
        return f"CC-BY{'-NC' if found['nc'] else ''}{more}-{found['cc'].replace(' ', '.')}"
    return next(name for i, (name, _) in enumerate(NAMED) if found[f"n{i}"])


def spdx_licences(expression: str) -> list[str]:
    """Licences of an SPDX expression, old GNU names in their present form; exceptions are left out."""
    names = re.sub(r"\bWITH\s+\S+|\b(?:AND|OR)\b|[()]", " ", expression).split()
    gnu = lambda m: m[1] + ("-or-later" if m[2] else "-only")
    return [re.sub(r"^([AL]?GPL-\d\.\d)(\+?)$", gnu, name) for name in names]


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of the known sentences, in order; code points, end exclusive.

    A sentence may run over several lines, or end with its line without a mark; both readings
    are tried.
    """
    found = {}
    if not HINT.search(text):
        return []
    for line in SPDX.finditer(text):
        for i, name in enumerate(spdx_licences(line[1])):
            found[line.start(), i] = (line.start(), line.end(), f"{NAMES}{name}")
    for boundary in (SENTENCE_END, re.compile(f"{SENTENCE_END.pattern}|{LINE_END.pattern}")):
        start = 0
        for end, after in [(m.start(), m.end()) for m in boundary.finditer(text)] + [(len(text), len(text))]:
            sentence = normalise(text[start:end])
            name = known_sentence(sentence)
            if not name and "under " in sentence and (licence := named_licence(sentence)):
                name = f"{NAMES}{licence}"
            if name:
                found[start, 0] = (start, end, name)
            start = after
    # Of two readings that end together, the later start leaves out what stands before the notice.
    latest = {(end, i): start for (start, i), (_, end, _) in sorted(found.items())}
    return [found[start, i] for start, i in sorted(found) if latest[found[start, i][1], i] == start]


def match_rules(sentences: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """(licence, start, end) for every rule matched, from left to right without overlap."""
    found, at = [], 0
    names = [name for _, _, name in sentences]
    while at < len(names):
        for licence, rule in RULES:
            if tuple(names[at : at + len(rule)]) == rule:
                found.append((licence, sentences[at][0], sentences[at + len(rule) - 1][1]))
                at += len(rule)
                break
        else:
            if names[at].startswith(NAMES):
                found.append((names[at].removeprefix(NAMES), *sentences[at][:2]))
            at += 1
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences stated in every text: one row per row of ``docs`` (``doc_id``, ``text``).

    ``licenses`` are the distinct names in order of appearance, ``spans`` where each statement
    stands; both are empty if there is none, as for a null or empty text. Other columns are
    ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [match_rules(sentence_ids(text)) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "licenses": [list(dict.fromkeys(name for name, _, _ in one)) for one in found],
                "spans": [",".join(f"{name}:{start}:{end}" for name, start, end in one) for one in found],
            })

    return whole_texts(docs).mapInPandas(scan, "doc_id long, licenses array<string>, spans string")


def scan_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every text of ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
