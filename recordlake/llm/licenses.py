"""License scan: ordered signature rules over a text's words.

A text is reduced to its lower-case words with single spaces between them.  Each
signature is a regular expression over that form with a keyword that must occur
before the expression is tried.  Where two findings overlap, one that lies inside
another of equal or higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlake.llm.texts import map_texts, words_of


@dataclass(frozen=True)
class Signature:
    """An expression to try if the text holds one keyword of each tuple."""

    label: str
    pattern: str
    keywords: tuple[tuple[str, ...], ...]
    priority: int


#: Plain phrases that always count as a mention of their label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licenses by label: an expression for the name as it stands among words, and keywords of
#: which every match holds one.
NAMES = {
    "gpl": (r"gnu general public licen[cs]e|gnu gpl|gpl ?v?[123]", ("general public", "gpl")),
    "lgpl": (r"gnu (?:lesser|library) general public licen[cs]e|lgpl(?: ?v?[23])?(?: 1)?", ("general public", "lgpl")),
    "agpl": (r"(?:gnu )?affero general public licen[cs]e|agpl(?: ?v?3)?", ("affero", "agpl")),
    "gfdl": (r"gnu free documentation licen[cs]e|gfdl", ("free documentation", "gfdl")),
    "apache": (r"apache (?:software )?licen[cs]e|apache 2(?: 0)?", ("apache",)),
    "mit": (r"(?:mit|expat|x11) licen[cs]e", ("mit licen", "expat licen", "x11 licen")),
    "bsd": (r"(?:(?:new|modified|simplified|revised) )?bsd (?:[0234] clause )?licen[cs]e", ("bsd",)),
    "mpl": (r"mozilla public licen[cs]e|mpl [12](?: [01])?", ("mozilla", "mpl ")),
    "epl": (r"eclipse public licen[cs]e|epl [12] 0", ("eclipse", "epl ")),
    "cddl": (r"common development and distribution licen[cs]e|cddl", ("common development", "cddl")),
    "cpl": (r"common public licen[cs]e", ("common public",)),
    "isc": (r"isc licen[cs]e", ("isc licen",)),
    "zlib": (r"zlib (?:libpng )?licen[cs]e", ("zlib",)),
    "boost": (r"boost software licen[cs]e", ("boost software",)),
    "artistic": (r"(?:perl )?artistic licen[cs]e", ("artistic licen",)),
    "python": (r"python software foundation licen[cs]e|psf licen[cs]e", ("python software", "psf licen")),
    "unlicense": (r"the unlicense|unlicense org", ("unlicense",)),
    "wtfpl": (r"wtfpl", ("wtfpl",)),
    "eupl": (r"european union public licen[cs]e|eupl", ("european union", "eupl")),
    "ofl": (r"(?:sil )?open font licen[cs]e", ("open font",)),
    "odbl": (r"open database licen[cs]e|odbl", ("open database", "odbl")),
    "odc-by": (r"open data commons attribution licen[cs]e", ("data commons",)),
    "ms-pl": (r"microsoft public licen[cs]e", ("microsoft public",)),
    "afl": (r"academic free licen[cs]e", ("academic free",)),
    "osl": (r"open software licen[cs]e", ("open software",)),
    "openssl": (r"openssl licen[cs]e", ("openssl",)),
    "ncsa": (r"ncsa (?:open source )?licen[cs]e", ("ncsa",)),
    "postgresql": (r"postgresql licen[cs]e", ("postgresql",)),
    "ruby": (r"ruby licen[cs]e", ("ruby licen",)),
    "php": (r"php licen[cs]e", ("php licen",)),
    "cc0": (r"cc0(?: 1 0)?|cc zero|creative commons zero", ("cc0", "cc zero", "commons zero")),
    "cc-by": (r"cc by|creative commons attribution", ("cc by", "creative commons")),
    "cc-by-sa": (r"cc by sa|creative commons attribution share ?alike", ("cc by sa", "creative commons")),
    "cc-by-nd": (r"cc by nd|creative commons attribution no ?deriv(?:ative)?s?", ("cc by nd", "creative commons")),
    "cc-by-nc": (r"cc by nc|creative commons attribution non ?commercial", ("cc by nc", "creative commons")),
    "cc-by-nc-sa": (r"cc by nc sa|creative commons attribution non ?commercial share ?alike", ("cc by nc sa", "creative commons")),
    "cc-by-nc-nd": (r"cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?", ("cc by nc nd", "creative commons")),
    "public-domain": (r"(?:in|into|to) the public domain", ("public domain",)),
}

#: Short names as they follow "licensed under", by label; SPDX identifiers are among them.
SHORT_NAMES = {
    "gpl": (r"(?:gnu )?gpl(?: ?v?[123](?: 0)?)?", ("gpl",)),
    "lgpl": (r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?", ("lgpl",)),
    "agpl": (r"(?:gnu )?agpl(?: ?v?[13](?: 0)?)?", ("agpl",)),
    "gfdl": (r"(?:gnu )?gfdl(?: 1 [123])?", ("gfdl",)),
    "apache": (r"apache(?: ?v?[12](?: [01])?)?", ("apache",)),
    "mit": (r"mit(?: 0)?|expat|x11", ("mit", "expat", "x11")),
    "bsd": (r"(?:[01234] clause )?bsd(?: [01234] clause(?: patent| clear| lbnl| uc)?)?|0bsd", ("bsd",)),
    "mpl": (r"mpl(?: ?v?[12](?: [01])?)?", ("mpl",)),
    "epl": (r"epl(?: ?v?[12](?: 0)?)?", ("epl",)),
    "cddl": (r"cddl(?: 1 [01])?", ("cddl",)),
    "cpl": (r"cpl(?: 1 0)?", ("cpl",)),
    "isc": (r"isc", ("isc",)),
    "zlib": (r"zlib(?: acknowledgement)?", ("zlib",)),
    "boost": (r"bsl 1 0", ("bsl 1 0",)),
    "busl": (r"busl 1 1", ("busl",)),
    "artistic": (r"artistic [12] 0(?: perl| cl8)?|clartistic", ("artistic",)),
    "python": (r"psf(?: 2 0)?|python 2 0(?: 1)?", ("psf", "python 2 0")),
    "unlicense": (r"(?:the )?unlicense", ("unlicense",)),
    "wtfpl": (r"wtfpl", ("wtfpl",)),
    "eupl": (r"eupl(?: ?v?1 [012])?", ("eupl",)),
    "ofl": (r"(?:sil )?ofl(?: 1 [01])?(?: no rfn| rfn)?", ("ofl",)),
    "odbl": (r"odbl(?: 1 0)?", ("odbl",)),
    "odc-by": (r"odc by(?: 1 0)?", ("odc by",)),
    "pddl": (r"pddl(?: 1 0)?", ("pddl",)),
    "ms-pl": (r"ms pl", ("ms pl",)),
    "ms-rl": (r"ms rl", ("ms rl",)),
    "afl": (r"afl(?: [123] [012])?", ("afl",)),
    "osl": (r"osl(?: [123] [01])?", ("osl",)),
    "ncsa": (r"ncsa", ("ncsa",)),
    "hpnd": (r"hpnd", ("hpnd",)),
    "upl": (r"upl(?: 1 0)?", ("upl",)),
    "sspl": (r"sspl(?: 1 0)?", ("sspl",)),
    "cecill": (r"cecill(?: [12] [01]| [bc])?", ("cecill",)),
    "mulan": (r"mulanpsl [12] 0", ("mulanpsl",)),
    "cc0": (r"cc0(?: 1 0)?", ("cc0",)),
    "cc-by": (r"cc by(?: [1234] [05])?", ("cc by",)),
    "cc-by-sa": (r"cc by sa(?: [1234] [05])?", ("cc by sa",)),
    "cc-by-nd": (r"cc by nd(?: [1234] [05])?", ("cc by nd",)),
    "cc-by-nc": (r"cc by nc(?: [1234] [05])?", ("cc by nc",)),
    "cc-by-nc-sa": (r"cc by nc sa(?: [1234] [05])?", ("cc by nc sa",)),
    "cc-by-nc-nd": (r"cc by nc nd(?: [1234] [05])?", ("cc by nc nd",)),
}

#: SPDX identifiers that are product names or plain words elsewhere.
SPDX_NAMES = {
    "openssl": (r"openssl(?: standalone)?", ("openssl",)),
    "postgresql": (r"postgresql", ("postgresql",)),
    "ruby": (r"ruby", ("ruby",)),
    "php": (r"php 3 0(?:1)?", ("php 3 0",)),
    "vim": (r"vim", ("vim",)),
    "curl": (r"curl", ("curl",)),
    "tcl": (r"tcl", ("tcl",)),
    "w3c": (r"w3c(?: \d+)?", ("w3c",)),
    "unicode": (r"unicode (?:3 0|dfs 201[56]|tou)", ("unicode",)),
    "zpl": (r"zpl [12] [01]", ("zpl",)),
    "blueoak": (r"blueoak 1 0 0", ("blueoak",)),
}

#: Ways to state a license ({name} stands for the name's expression), keywords of the
#: statement and its priority.  A full statement ranks above a bare name.
FORMS = (
    (r"spdx licen[cs]e identifier (?:{name})(?: only| or later)?", ("spdx",), 5),
    (r"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?", (" under ",), 4),
    (r"(?:subject to|see|under) the (?:terms of the )?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?", ("subject to the ", "see the ", "under the "), 3),
    (r"(?:{name}) (?:version |v)?\d+(?: \d+)?", (), 2),
    (r"(?:{name})", (), 1),
)

#: Full grant texts, known by a sentence that only they contain, with their label.  Where one
#: sentence begins another, the longer one counts.
GRANTS = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission is hereby granted free of charge to any person or organization obtaining a copy": "boost",
    "to deal with the software without restriction": "ncsa",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "permission to use copy modify and distribute this software for any purpose": "isc",
    "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted": "hpnd",
    "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted": "postgresql",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this program is free software you can redistribute it and or modify": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "this library is free software you can redistribute it and or modify": "lgpl",
    "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license": "gfdl",
    "you may not use this file except in compliance with the license": "apache",
    "the contents of this file are subject to the terms of the common development and distribution license the license you may not use this file except in compliance with the license": "cddl",
    "the contents of this file are subject to the mozilla public license version 1 1 the license you may not use this file except in compliance with the license": "mpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "the accompanying program is provided under the terms of this eclipse public license": "epl",
    "the accompanying program is provided under the terms of this common public license": "cpl",
    "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "you may make and give away verbatim copies of the source form of the software without restriction": "ruby",
    "you may make and give away verbatim copies of the source form of the standard version of this package without restriction": "artistic",
    "psf hereby grants licensee a nonexclusive royalty free world wide license": "python",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "you just do what the fuck you want to": "wtfpl",
    "this font software is licensed under the sil open font license": "ofl",
    "this product includes software developed by the openssl project for use in the openssl toolkit": "openssl",
    "this source file is subject to version 3 01 of the php license": "php",
    "this license governs use of the accompanying software if you use the software you accept this license": "ms-pl",
    "waived all copyright and related or neighboring rights": "cc0",
}
HIGHEST_PRIORITY = 6


def license_signatures() -> list[Signature]:
    """The grant texts, then every license name in every form; highest priority first.

    An SPDX line can name several licenses.  The finding of a later one spans the earlier
    ones, so it has a lower priority, which keeps both.
    """
    identifiers = SHORT_NAMES | SPDX_NAMES
    listed = "|".join(name for name, _ in identifiers.values())
    spdx = [
        Signature(label, rf"spdx licen[cs]e identifier (?:(?:{listed})(?: only| or later)?(?: with(?: \w+){{1,5}}?)? (?:or|and) ){{{before}}}(?:{name})(?: only| or later)?", (keywords, ("spdx",)), 5 - before)
        for before in range(4)
        for label, (name, keywords) in identifiers.items()
    ]
    under = r"(?:licen[cs]ed|released|distributed|published|available) under (?:an? |the )?(?:terms of (?:an? |the )?)?"
    short = [Signature(label, rf"{under}(?:{name})", (keywords, (" under ",)), 4) for label, (name, keywords) in SHORT_NAMES.items()]
    named = [
        Signature(label, form.format(name=name), tuple(k for k in (keywords, form_keywords) if k), priority)
        for form, form_keywords, priority in FORMS
        for label, (name, keywords) in NAMES.items()
    ]
    return [Signature(label, text, ((text,),), HIGHEST_PRIORITY) for text, label in GRANTS.items()] + spdx + short + named


def _findings(text: str, rules: Sequence[tuple[Signature, re.Pattern]], keywords: frozenset[str]) -> list[tuple[str, int, int, int]]:
    """Surviving (label, start, end, priority) in character positions; rules come highest priority first."""
    there = {k for k in keywords if k in text}
    kept: list[tuple[str, int, int, int]] = []
    if not there:
        return kept
    found = [
        (rule.label, m.start(), m.end(), rule.priority)
        for rule, pattern in rules
        if all(not there.isdisjoint(k) for k in rule.keywords)
        for m in pattern.finditer(text)
    ]
    # A match is dropped if one that starts no later ends no earlier: a kept one of higher
    # priority, or one of the same priority, taken by start and longest first.
    for _, same in groupby(found, key=lambda f: f[3]):
        starts, ends = [k[1] for k in kept], list(accumulate((k[2] for k in kept), max))
        fresh, reach = [], -1
        for f in sorted(same, key=lambda f: (f[1], -f[2], f[0])):
            before = bisect_right(starts, f[1])
            if f[2] > reach and not (before and ends[before - 1] >= f[2]):
                fresh.append(f)
            reach = max(reach, f[2])
        kept = sorted(kept + fresh, key=lambda f: f[1])
    return kept


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] | None = None,
    phrases: dict[str, str] = PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Phrase places and license findings of every whole text.

    Returns ``n_words``, ``places`` (label and first word of each place where a phrase's
    words stand consecutively) and ``findings`` (label, first word, last word and
    priority of each surviving signature match), with words counted from 0.  A null
    or empty text has no words and empty lists.  Repeated rows give repeated results.
    """
    rules = list(license_signatures() if signatures is None else signatures)

    def start():
        compiled = [(r, re.compile(rf"\b(?:{r.pattern})\b")) for r in sorted(rules, key=lambda r: -r.priority)]
        keywords = frozenset(k for r in rules for any_of in r.keywords for k in any_of)

        def of_text(text: bytes | None) -> tuple:
            words = words_of(text or b"")
            line = b" ".join(words).decode("utf-8", "replace")
            padded, places = f" {line} ", []
            for phrase, label in phrases.items():
                word, last, at = 0, 0, padded.find(f" {phrase} ")
                while at >= 0:
                    word, last = word + padded.count(" ", last, at), at
                    places.append({"label": label, "first_word": word})
                    at = padded.find(f" {phrase} ", at + 1)
            findings = [
                {"label": label, "first_word": line.count(" ", 0, a), "last_word": line.count(" ", 0, b), "priority": priority}
                for label, a, b, priority in _findings(line, compiled, keywords)
            ]
            return len(words), places, findings

        return of_text

    fields = (
        "n_words long, places array<struct<label: string, first_word: long>>, "
        "findings array<struct<label: string, first_word: long, last_word: long, priority: int>>"
    )
    return map_texts(docs, fields, start, id_col, text_col)


def license_summary(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One flat row per scanned text: counts, outer places, labels and a score from the strongest finding."""
    places, findings = F.col("places"), F.col("findings")
    base = F.transform(places, lambda p: p["label"])
    found = F.transform(findings, lambda f: f["label"])
    strongest = F.array_max(F.transform(findings, lambda f: f["priority"])) / HIGHEST_PRIORITY
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        id_col,
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["first_word"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["first_word"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, found)).alias("labels"),
        F.greatest(F.coalesce(strongest, F.lit(0.0)), (F.size(places) > 0).cast("double") / HIGHEST_PRIORITY).alias("score"),
    )
