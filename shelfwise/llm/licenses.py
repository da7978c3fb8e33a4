"""Find license notices in texts with ordered signature rules.

A text is read as its words: A-Z in lower case, and anything but letters, digits and
non-ASCII characters separates.  A rule is a pattern over these words, joined by single
spaces, with the label it reports.  It runs only on texts that hold its keyword.  Where
detections overlap, one that lies within another of higher priority is dropped, so "gnu
general public license version 3" reports the version and not also the bare name.

Short names such as "MIT" or "Apache 2" mean much else too.  They count only beside a word
that speaks of a license, as in an SPDX tag, whose licenses are read one by one.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, slices

# Plain names that are always reported, wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# License families: label, keyword, name as a pattern, versions.  Every spelling of the name holds the keyword.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", "1 2 3"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e", "2.1 3"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2 2.1 3"),
    ("agpl", "agpl", r"(?:gnu )?agpl", "1 3"),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e", "2"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e", "1 2 3"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1 2 3"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", "1.0 2.0"),
    ("cddl", "cddl", r"(?:common development and distribution licen[sc]e )?cddl", "1.0 1.1"),
    ("eupl", "union", r"european union public licen[sc]e", "1.0 1.1 1.2"),
    ("artistic", "artistic", r"artistic licen[sc]e", "1.0 2.0"),
    ("boost", "boost", r"boost software licen[sc]e", "1.0"),
    ("afl", "academic", r"academic free licen[sc]e", "2.1 3.0"),
    ("osl", "software", r"open software licen[sc]e(?: osl)?", "2.1 3.0"),
    ("ofl", "sil", r"sil open font licen[sc]e", "1.0 1.1"),
    ("psf", "python", r"python software foundation licen[sc]e", "2"),
    ("php", "php", r"php licen[sc]e", "3.0 3.01"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", ""),
    ("isc", "isc", r"isc licen[sc]e", ""),
    ("mit", "mit", r"mit licen[sc]e", ""),
    ("mit", "expat", r"expat licen[sc]e", ""),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?", ""),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd)(?: licen[sc]e)?", ""),
    ("bsd", "bsd", r"bsd licen[sc]e", ""),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ""),
    ("wtfpl", "wtfpl", r"wtfpl", "2"),
    ("cc0", "cc0", r"(?:creative commons )?(?:zero )?cc0", "1.0"),
]
# Names too short to stand alone: label, name, versions.
SHORT_NAMES = [("mit", "mit", ""), ("isc", "isc", ""), ("zlib", "zlib", ""), ("bsd", "bsd", ""), ("apache", "apache", "1.0 1.1 2.0"),
               ("mpl", "mpl", "1.0 1.1 2.0"), ("epl", "epl", "1.0 2.0"), ("eupl", "eupl", "1.0 1.1 1.2"),
               ("gfdl", "gfdl", "1.1 1.2 1.3"), ("boost", "bsl", "1.0"), ("artistic", "artistic", "1.0 2.0"),
               ("afl", "afl", "2.1 3.0"), ("osl", "osl", "2.1 3.0"), ("ofl", "ofl", "1.0 1.1"), ("psf", "psf", "2"), ("php", "php", "3.0 3.01")]
CLEAR_WITH_VERSION = {"mpl", "eupl", "gfdl"}
GNU = {"agpl", "lgpl", "gpl", "gfdl"}  # their notices say whether later versions are allowed
CREATIVE_COMMONS = {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives",
                    "by-nc": "attribution noncommercial", "by-nc-sa": "attribution noncommercial sharealike",
                    "by-nc-nd": "attribution noncommercial noderivatives"}
# Signature sentences of license texts: label, keyword, pattern.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
]
# Ways a notice names its license, a part of a word that each holds, and how sure it makes a detection.
PHRASES = [
    (3, 1.0, "licen", r"(?:re)?licen[sc]ed under (?:the )?(?:terms of (?:the )?)?{}"),
    (3, 1.0, "under", r"(?:released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?{}"),
    (3, 1.0, "identifier", r"licen[sc]e identifier {}"),
    (2, 0.9, "to", r"subject to (?:the )?(?:terms of (?:the )?)?{}"),
    (2, 0.9, "governed", r"governed by (?:the )?(?:terms of (?:the )?)?{}"),
]
BESIDE = [(2, 0.9, "licen", r"licen[sc]e (?:is )?{}"), (2, 0.9, "licen", r"{} licen[sc]ed?")]
ALONE = [(1, 0.8, "", r"{}")]


class Rule(NamedTuple):
    priority: int
    certainty: float
    label: str
    keyword: bytes
    context: bytes           # a text without it cannot match either
    pattern: re.Pattern


def versions_of(label: str, name: str, versions: str) -> Iterator[tuple[int, str, str]]:
    """Priority, label and pattern of a name with each of its versions, joined or apart."""
    for version in versions.split():
        digits = version.removesuffix(".0").replace(".", " ") + "(?: 0)?" * (version.endswith(".0") or "." not in version)
        full = rf"{name} ?(?:version |v ?)?{digits}"
        yield 10, f"{label}-{version}", rf"{full}(?! \d)"
        if label in GNU:
            notice = rf"{name} as published by the free software foundation (?:either )?version {digits} of the licen[sc]e"
            yield 15, f"{label}-{version}", notice
            yield 20, f"{label}-{version}-or-later", rf"{notice} or at your option any later version"
            yield 20, f"{label}-{version}-or-later", rf"{full} or (?:any )?later"
            yield 20, f"{label}-{version}-only", rf"{full} only"


@functools.lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, highest priority first: a version counts for more than the way it is named."""
    named = []
    for label, keyword, name, versions in FAMILIES:
        named.append((0, label, keyword, name, PHRASES + ALONE))
        named += [(bonus, full, keyword, pattern, PHRASES + ALONE) for bonus, full, pattern in versions_of(label, name, versions)]
    for label, name, versions in SHORT_NAMES:
        named.append((0, label, name, name, PHRASES + BESIDE))
        named += [(bonus, full, name, pattern, PHRASES + BESIDE + ALONE * (label in CLEAR_WITH_VERSION))
                  for bonus, full, pattern in versions_of(label, name, versions)]
    for kind, long_name in CREATIVE_COMMONS.items():
        for keyword, spelling in (("cc", f"cc {kind.replace('-', ' ')}"), ("commons", f"creative commons {long_name}")):
            name = rf"{spelling}(?: licen[sc]e)?"
            named.append((0, f"cc-{kind}", keyword, rf"{name}(?! (?:nc|nd|sa|non|share|no))", PHRASES + ALONE))
            for version in ("2.0", "2.5", "3.0", "4.0"):
                named.append((10, f"cc-{kind}-{version}", keyword, rf"{name} {version.replace('.', ' ')}", PHRASES + ALONE))
    found = [Rule(bonus + priority, certainty, label, keyword.encode(), context.encode(),
                  re.compile(rf"(?<= ){phrase.format(name)}(?= )".encode()))
             for bonus, label, keyword, name, phrases in named for priority, certainty, context, phrase in phrases]
    found += [Rule(20, 1.0, label, keyword.encode(), b"", re.compile(rf"(?<= ){pattern}(?= )".encode()))
              for label, keyword, pattern in SENTENCES]
    return sorted(found, key=lambda rule: -rule.priority)


_NAME = re.compile(rb"(?<= )(?:" + "|".join(NAMES).encode() + rb")(?= )")
_TAG = re.compile(rb"spdx-license-identifier:([^\r\n]*)", re.IGNORECASE)
_JOINS = re.compile(rb"[ \t()]+(?:AND|OR|WITH|and|or|with)[ \t()]+")
_TO_WORDS = bytes((c + 32 if 65 <= c <= 90 else c) if ALPHANUMERIC[c] else 32 for c in range(256))


class Notices(NamedTuple):
    starts: list[int]        # first word of every plain name
    names: list[str]         # their labels
    labels: list[str]        # those and the rules' labels
    score: float


NOTHING = Notices([], [], [], 0.0)


def find_notices(text: bytes) -> Notices:
    """Notices of one text, given as UTF-8."""
    folded = text.translate(_TO_WORDS)
    here = {k for k in _keywords() if k in folded}
    active = [rule for rule in rules() if rule.keyword in here and rule.context in folded] if here else []
    if not active:
        return NOTHING
    words = b" " + b" ".join(folded.split()) + b" "
    spelled = words
    if b" spdx license identifier " in words:  # each further license of a tag, as if it had its own
        more = [name for tag in _TAG.findall(text) for name in _JOINS.split(tag)[1:]]
        spelled += b"".join(b"\n license identifier " + b" ".join(name.translate(_TO_WORDS).split()) + b" " for name in more)
    kept: list[Rule] = []
    spans: list[tuple[int, int]] = []  # of all detections so far, in order
    starts: list[int] = []
    reach: list[int] = []              # the furthest end up to each
    for rule in active:
        new = []
        for found in rule.pattern.finditer(spelled):
            before = bisect_right(starts, found.start())
            if not before or reach[before - 1] < found.end():
                new.append(found.span())
        if new:
            kept.append(rule)
            spans = sorted(spans + new)
            starts, reach = [b for b, _ in spans], list(accumulate((e for _, e in spans), max))
    plain = [(found.start(), NAMES[found[0].decode()]) for found in _NAME.finditer(words)]
    first_words, at, seen = [], 0, -1
    for begin, _ in plain:
        seen += words.count(b" ", at, begin)
        at = begin
        first_words.append(seen)
    names = sorted({label for _, label in plain})
    return Notices(first_words, names, sorted({rule.label for rule in kept}.union(names)),
                   max([rule.certainty for rule in kept] + [0.5 * bool(plain)]))


@functools.lru_cache(maxsize=1)
def _keywords() -> list[bytes]:
    return sorted({rule.keyword for rule in rules()} | {name.split()[0].encode() for name in NAMES})


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices of every text.

    Returns ``doc_id`` (the key), ``n_words``, ``name_starts`` (the first word of each plain
    license name, counted from 0), ``names`` and ``labels`` (distinct and sorted; ``labels``
    adds what the rules report) and ``score``, how sure the surest notice is.

    A null or empty text has no words and no notice.  Null keys and repeated rows pass
    through.  An empty table gives no rows, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                raw, cuts = texts.data.tobytes(), texts.offsets.tolist()
                found = [find_notices(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(np.diff(texts.find_words(ALPHANUMERIC).offsets)),
                    pa.array([n.starts for n in found], pa.list_(pa.int64())),
                    pa.array([n.names for n in found], pa.list_(pa.string())),
                    pa.array([n.labels for n in found], pa.list_(pa.string())),
                    pa.array([n.score for n in found], pa.float64()),
                ], names=["doc_id", "n_words", "name_starts", "names", "labels", "score"])

    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
                .mapInArrow(run, "doc_id BIGINT, n_words BIGINT, name_starts ARRAY<BIGINT>, names ARRAY<STRING>, "
                                 "labels ARRAY<STRING>, score DOUBLE"))
