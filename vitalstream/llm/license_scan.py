"""Finding licence statements in texts with ordered signature rules.

A text is reduced to its lower-case words.  Each rule is a pattern over
those words with a label and a priority, and is only tried on texts that
hold one of its keywords.  Where detections overlap, one that lies within
another of at least its priority is dropped, so that a full notice is not
also reported as a bare mention of the licence's name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vitalstream.llm.license_texts import LICENSE_TEXTS
from vitalstream.llm.texts import map_texts
from vitalstream.sources.tables import read_table

# Phrases that always count, wherever their words stand consecutively: label, keyword.
BASE_PHRASES = {
    "under the mit license": ("mit", "mit"),
    "apache license version 2": ("apache-2", "apache"),
    "cc by nc": ("cc-by-nc", "nc"),
}

# label: (keywords, name as a pattern over words, SPDX identifier as words).  Whatever
# the name matches holds one of the keywords as a whole word.
LICENSES = {
    "mit": ("mit", r"mit", "mit"),
    "apache-1.1": ("apache", r"apache(?: software)?(?: license)?(?: version)? 1 1", "apache 1 1"),
    "apache-2": ("apache apache2", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?", "apache 2 0"),
    "bsd-2-clause": ("bsd freebsd", r"(?:2|two) clause bsd|bsd 2(?: clause)?|simplified bsd|freebsd", "bsd 2 clause"),
    "bsd-3-clause": ("bsd", r"(?:3|three) clause bsd|bsd 3(?: clause)?|(?:new|revised|modified) bsd", "bsd 3 clause"),
    "bsd-4-clause": ("bsd", r"(?:4|four) clause bsd|bsd 4(?: clause)?|original bsd", "bsd 4 clause"),
    "0bsd": ("0bsd zero", r"0bsd|zero clause bsd", "0bsd"),
    "gpl-1": ("gpl gpl1 gplv1 general", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?1(?: 0)?|gplv1", "gpl 1 0"),
    "gpl-2": ("gpl gpl2 gplv2 general", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?2(?: 0)?|gplv2", "gpl 2 0"),
    "gpl-3": ("gpl gpl3 gplv3 general", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?3(?: 0)?|gplv3", "gpl 3 0"),
    "lgpl-2.1": ("lgpl lgpl2 lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?2 1", "lgpl 2 1"),
    "lgpl-3": ("lgpl lgpl3 lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?", "lgpl 3 0"),
    "agpl-3": ("agpl agpl3 affero", r"(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?3(?: 0)?", "agpl 3 0"),
    "gfdl": ("gfdl documentation", r"(?:gnu )?free documentation license|gfdl", "gfdl 1 3"),
    "mpl-1.1": ("mozilla mpl", r"mozilla public license(?: version| v)? ?1 1|mpl 1 1", "mpl 1 1"),
    "mpl-2": ("mozilla mpl", r"mozilla public license(?: version| v)? ?2(?: 0)?|mpl 2(?: 0)?", "mpl 2 0"),
    "epl-1": ("eclipse epl", r"eclipse public license(?: version| v)? ?1(?: 0)?|epl 1(?: 0)?", "epl 1 0"),
    "epl-2": ("eclipse epl", r"eclipse public license(?: version| v)? ?2(?: 0)?|epl 2(?: 0)?", "epl 2 0"),
    "cddl-1": ("cddl distribution", r"common development and distribution license|cddl(?: 1(?: 0)?)?", "cddl 1 0"),
    "cpl-1": ("common", r"common public license(?: version)?(?: 1 0)?", "cpl 1 0"),
    "ms-pl": ("microsoft", r"microsoft public license", "ms pl"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license", "ms rl"),
    "isc": ("isc", r"isc", "isc"),
    "zlib": ("zlib", r"zlib(?: libpng)?", "zlib"),
    "unlicense": ("unlicense", r"(?:the )?unlicense", "unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl", "wtfpl"),
    "boost-1": ("boost bsl", r"boost software license(?: version)?(?: 1 0)?", "bsl 1 0"),
    "busl-1.1": ("business busl", r"business source license(?: 1 1)?", "busl 1 1"),
    "artistic-1": ("artistic", r"artistic license 1(?: 0)?", "artistic 1 0"),
    "artistic-2": ("artistic", r"artistic license 2(?: 0)?", "artistic 2 0"),
    "python-2": ("python psf", r"python software foundation license|psf license", "python 2 0"),
    "postgresql": ("postgresql", r"postgresql", "postgresql"),
    "openssl": ("openssl", r"openssl", "openssl"),
    "php-3": ("php", r"php license(?: version)? 3(?: 0 1?)?", "php 3 01"),
    "ruby": ("ruby", r"ruby", "ruby"),
    "vim": ("vim", r"vim", "vim"),
    "x11": ("x11", r"x11", "x11"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?", "ncsa"),
    "afl-3": ("academic afl", r"academic free license(?: version| v)? ?3(?: 0)?", "afl 3 0"),
    "osl-3": ("osl open", r"open software license(?: version| v)? ?3(?: 0)?|osl 3(?: 0)?", "osl 3 0"),
    "eupl-1.2": ("eupl european", r"european union public license(?: version)?(?: 1 2)?|eupl", "eupl 1 2"),
    "ofl-1.1": ("ofl open", r"(?:sil )?open font license(?: version)?(?: 1 1)?|ofl", "ofl 1 1"),
    "odbl-1": ("odbl database", r"open database license|odbl", "odbl 1 0"),
    "odc-by-1": ("odc data", r"open data commons attribution license|odc by", "odc by 1 0"),
    "pddl-1": ("pddl dedication", r"public domain dedication and license|pddl", "pddl 1 0"),
    "cc0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    "cc-by": ("cc creative", r"(?:cc by|creative commons attribution)(?: [1-4] \d)?", "cc by 4 0"),
    "cc-by-sa": ("cc creative", r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] \d)?", "cc by sa 4 0"),
    "cc-by-nd": ("cc creative", r"(?:cc by nd|creative commons attribution no ?derivatives)(?: [1-4] \d)?", "cc by nd 4 0"),
    "cc-by-nc": ("cc creative", r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] \d)?", "cc by nc 4 0"),
    "cc-by-nc-sa": (
        "cc creative",
        r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] \d)?",
        "cc by nc sa 4 0",
    ),
    "cc-by-nc-nd": (
        "cc creative",
        r"(?:cc by nc nd|creative commons attribution non ?commercial no ?derivatives)(?: [1-4] \d)?",
        "cc by nc nd 4 0",
    ),
}

# Ways to state a licence, each with its priority; every licence gets one rule for each of them.
STATEMENTS = (
    (95, r"spdx license identifier (?:{spdx})"),
    (
        85,
        r"(?:licensed|released|distributed|published|available|provided|covered|redistributed) under (?:the )?"
        r"(?:terms (?:and conditions )?of )?(?:the )?(?:{name})(?: licen[sc]e)?",
    ),
    (75, r"subject to (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[sc]e)?"),
    (60, r"(?:{name}) licen[sc]e"),
    (50, r"licen[sc]e (?:is )?(?:the )?(?:{name})"),
)

# Statements that name no version, as label: (keywords, name).  What the headers of
# the GNU licences say after the name gives the version, so they don't count here.
_NO_HEADER = r"(?! as published by the free software foundation (?:inc )?(?:either )?version)"
UNVERSIONED = {
    "bsd": ("bsd", r"bsd(?: style)?"),
    "gpl": ("gpl general", rf"(?:gnu )?(?:gpl|general public license){_NO_HEADER}"),
    "lgpl": ("lgpl lesser", rf"(?:gnu )?(?:lgpl|lesser general public license){_NO_HEADER}"),
    "agpl": ("agpl affero", rf"(?:gnu )?(?:agpl|affero general public license){_NO_HEADER}"),
}

_SOURCE_CLAUSE = r"redistributions of source code must retain the above copyright notice"
_NAMES_CLAUSE = r"neither the name of .{1,80}? nor the names of its contributors may be used"
_ADVERTISING_CLAUSE = r"all advertising materials mentioning features or use of this software"

# Sentences of the licences' own notices: label, keyword, pattern.  Those that span several
# clauses contain, and so drop, what a shorter licence with the same clauses would match.
NOTICES = (
    ("bsd-3-clause", "neither", rf"{_SOURCE_CLAUSE} .{{1,400}}? {_NAMES_CLAUSE}"),
    (
        "bsd-4-clause",
        "advertising",
        rf"{_SOURCE_CLAUSE} .{{1,400}}? {_ADVERTISING_CLAUSE} .{{1,300}}? {_NAMES_CLAUSE}"
        r" to endorse or promote products derived from this software(?: without specific prior written permission)?",
    ),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("apache-2", "unless", r"unless required by applicable law or agreed to in writing software distributed under"),
    ("bsd-3-clause", "neither", _NAMES_CLAUSE),
    ("bsd-2-clause", "redistributions", _SOURCE_CLAUSE),
    ("bsd-4-clause", "advertising", _ADVERTISING_CLAUSE),
    ("gpl-3", "foundation", r"free software foundation either version 3 of the license"),
    ("gpl-2", "foundation", r"free software foundation either version 2 of the license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "origin", r"the origin of this software must not be misrepresented"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("boost-1", "boost", r"distributed under the boost software license version 1 0"),
    ("wtfpl", "want", r"do what the fuck you want to public license"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
)


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


def _rule(label: str, priority: int, keywords: str, pattern: str) -> Rule:
    words = frozenset(word.encode() for word in keywords.split())
    return Rule(label, priority, words, re.compile(rf"(?<= )(?:{pattern})(?= )".encode()))


def signature_rules() -> list[Rule]:
    """All rules, those of highest priority first."""
    rules = [_rule(label, 100, keyword, phrase) for phrase, (label, keyword) in BASE_PHRASES.items()]
    rules += [_rule(label, 90, keywords, pattern) for label, keywords, pattern in (*NOTICES, *LICENSE_TEXTS)]
    rules += [
        _rule(label, priority, keywords, statement.format(name=name))
        for label, (keywords, name) in UNVERSIONED.items()
        for priority, statement in STATEMENTS
        if "spdx" not in statement
    ]
    rules += [
        _rule(label, priority, keywords if "spdx" not in statement else "spdx", statement.format(name=name, spdx=spdx))
        for label, (keywords, name, spdx) in LICENSES.items()
        for priority, statement in STATEMENTS
    ]
    return sorted(rules, key=lambda rule: -rule.priority)


@dataclass(frozen=True)
class Detection:
    """A licence statement: its place, in words from 0, and what it says."""

    first: int
    end: int
    label: str
    priority: int


# Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def text_words(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_FOLD).split()


class Scanner:
    """Applies rules to the words of texts."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.keywords = frozenset().union(*(rule.keywords for rule in rules))

    def scan(self, words: list[bytes]) -> list[Detection]:
        """Detections that no other of at least their priority contains, in order of place."""
        present = self.keywords.intersection(words)
        if not present:
            return []
        line = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        found = []
        for rule in self.rules:
            if rule.keywords.isdisjoint(present):
                continue
            at = rule.pattern.search(line)
            while at:
                first = int(np.searchsorted(spaces, at.start())) - 1
                found.append(Detection(first, first + at[0].count(b" ") + 1, rule.label, rule.priority))
                at = rule.pattern.search(line, at.start() + 1)
        return sorted(suppress_contained(found), key=lambda d: (d.first, d.end, d.label))


def suppress_contained(found: list[Detection]) -> list[Detection]:
    """Drops detections that lie within another of higher priority, or of equal priority and greater length."""
    kept: list[Detection] = []
    longest_end: dict[int, int] = {}  # of the kept detections, by first word
    for d in sorted(found, key=lambda d: (-d.priority, d.first - d.end, d.first, d.label)):
        inside = d.priority < 100 and any(
            longest_end.get(first, 0) >= d.end for first in range(max(0, d.first - MAX_STATEMENT), d.first + 1)
        )
        if not inside:
            kept.append(d)
            longest_end[d.first] = max(longest_end.get(d.first, 0), d.end)
    return kept


# Words that the longest statement can have.
MAX_STATEMENT = 120


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document's whole text.

    Per row: doc_id; n_words; n_base, the number of places where a base
    phrase stands, with first_word and last_word, the smallest and largest
    start among them, in words from 0 (null if there is none);
    base_labels and labels, the distinct labels of the base phrases and of
    all detections, sorted and comma-joined (empty if there is none);
    score, the certainty of the surest detection, from 0 to 1.  A null
    text counts as an empty one.
    """
    scanner = Scanner(signature_rules())

    def columns(texts: list[bytes]) -> list:
        rows = []
        for text in texts:
            words = text_words(text)
            found = scanner.scan(words)
            base = [d for d in found if d.priority == 100]
            starts = [d.first for d in base]
            rows.append(
                (
                    len(words),
                    len(base),
                    min(starts, default=None),
                    max(starts, default=None),
                    ",".join(sorted({d.label for d in base})),
                    ",".join(sorted({d.label for d in found})),
                    max((d.priority for d in found), default=0) / 100,
                )
            )
        return list(map(list, zip(*rows, strict=True)))

    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return map_texts(docs, columns, fields)


def license_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Scans every document for licence statements."""
    return scan_licenses(read_table(spark, tables, "documents"))
