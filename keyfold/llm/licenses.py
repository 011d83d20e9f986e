"""License and copyright statements in texts, found by ordered signature rules.

A rule is a regular expression with a priority and a keyword. Only rules whose keyword is among a
text's words run on it. Where matches overlap, one that lies inside a match of higher priority (or a
longer one of the same) is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyfold.llm import words as w

#: Label, keyword and name of each license. In a name, a space stands for anything between two words,
#: `?` after a word makes it optional, and `(a|b)` is a choice.
LICENSES = """
0bsd | 0bsd | 0bsd
afl-3.0 | academic | academic free license version? v?3 0?
agpl-3.0 | affero | gnu? affero general public license version? v?3 0?
agpl | affero | gnu? affero general public license
agpl-3.0 | agpl | agpl version? v?3 0?
apache-1.1 | apache | apache software? license version? v?1 1
apache-2.0 | apache | apache software? license version? v?2 0?
apache | apache | apache software? license
apsl-2.0 | apple | apple public source license version? 2? 0?
artistic-1.0 | artistic | artistic license version? v?1 0
artistic-2.0 | artistic | artistic license version? v?2 0
artistic | artistic | artistic license
bsd-2-clause | bsd | (simplified|freebsd) bsd license
bsd-2-clause | bsd | bsd 2 clause
bsd-3-clause | bsd | (new|modified|revised) bsd license
bsd-3-clause | bsd | bsd 3 clause
bsd-4-clause | bsd | (original|old) bsd license
bsd-4-clause | bsd | bsd 4 clause
bsd | bsd | bsd license
bsl-1.0 | boost | boost software license version? v?1? 0?
busl-1.1 | business | business source license version? v?1? 1?
catosl-1.1 | computer | computer associates trusted open source license
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-nc-3.0 | cc | cc by nc 3 0
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa 3 0
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-sa | cc | cc by sa
cc-by-nc-nd | creative | creative commons attribution (noncommercial|non commercial) (noderivatives|noderivs|no derivatives|no derivs)
cc-by-nc-sa | creative | creative commons attribution (noncommercial|non commercial) (sharealike|share alike)
cc-by-nc | creative | creative commons attribution (noncommercial|non commercial)
cc-by-nd | creative | creative commons attribution (noderivatives|noderivs|no derivatives|no derivs)
cc-by-sa | creative | creative commons attribution (sharealike|share alike)
cc-by | creative | creative commons attribution
cc0-1.0 | cc0 | cc0 1? 0?
cc0-1.0 | creative | creative commons zero
cddl-1.0 | cddl | cddl v?1? 0?
cddl-1.0 | distribution | common development and distribution license
cecill-2.1 | cecill | cecill v?2? 1?
cpal-1.0 | attribution | common public attribution license
cpl-1.0 | common | common public license
ecl-2.0 | educational | educational community license
efl-2.0 | eiffel | eiffel forum license
epl-1.0 | eclipse | eclipse public license version? v?1 0
epl-2.0 | eclipse | eclipse public license version? v?2 0
epl | eclipse | eclipse public license
eupl-1.2 | european | european union public licen[cs]e
fdl | documentation | gnu? free documentation license
gpl-1.0 | gnu | gnu general public license version? v?1
gpl-2.0 | gnu | gnu general public license version? v?2
gpl-3.0 | gnu | gnu general public license version? v?3
gpl-2.0 | gpl | gpl version? v?2
gpl-3.0 | gpl | gpl version? v?3
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
hpnd | historical | historical permission notice and disclaimer
ipl-1.0 | ibm | ibm public license
isc | isc | isc license
lgpl-2.1 | lesser | gnu? lesser general public license version? v?2 1
lgpl-3.0 | lesser | gnu? lesser general public license version? v?3
lgpl | lesser | gnu? lesser general public license
lgpl-2.0 | library | gnu? library general public license
lgpl-2.1 | lgpl | lgpl version? v?2 1
lgpl-3.0 | lgpl | lgpl version? v?3
lppl-1.3c | latex | latex project public license
mit | mit | mit license
mit-0 | mit | mit no attribution
mpl-1.1 | mozilla | mozilla public license version? v?1 1
mpl-2.0 | mozilla | mozilla public license version? v?2 0
mpl | mozilla | mozilla public license
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
mulanpsl-2.0 | mulan | mulan permissive software license
ncsa | illinois | university of illinois ncsa open source license
odbl-1.0 | odbl | odbl
odbl-1.0 | database | open (data commons)? open? database license
odc-by-1.0 | odc | odc by
ofl-1.1 | sil | sil open font license
openssl | openssl | openssl license
osl-3.0 | osl | open software license
php-3.01 | php | php license
postgresql | postgresql | postgresql licen[cs]e
psf-2.0 | python | python software foundation license
qpl-1.0 | qt | qt? q public license
sspl-1.0 | sspl | sspl
sspl-1.0 | side | server side public license
unlicense | unlicense | unlicense
upl-1.0 | universal | universal permissive license
vim | vim | vim license
wtfpl | wtfpl | wtfpl
x11 | x11 | x11 license
zlib | zlib | zlib (libpng)? license
zpl-2.1 | zope | zope public license
"""

#: What may lead to a license's name, with the priority and the confidence that it gives.
LEADS = [
    ("spdx license identifier", 50, 1.0),
    ("(released|licensed|available|distributed|published) under (the)? (terms of the)?", 40, 0.9),
    ("", 20, 0.6),
]

#: Statements apart from license names: label, keyword, words, priority, confidence.
STATEMENTS = [
    ("copyright", "copyright", "copyright c? [0-9]{4}", 30, 0.5),
    ("public-domain", "domain", "(in|into|to) the public domain", 30, 0.7),
    ("permissive-grant", "granted", "permission is hereby granted free of charge", 30, 0.8),
    ("no-warranty", "warranty", "without warranty of any kind", 10, 0.4),
    ("redistribution", "redistribution", "redistribution and use in source and binary forms", 30, 0.8),
    ("proprietary", "confidential", "proprietary and confidential", 30, 0.8),
]

#: Phrases that always count, also inside other matches.
BASE = [
    ("cc-by", "cc", "cc by", 10, 0.5),
    ("gpl", "general", "general public license", 10, 0.5),
    ("reserved", "reserved", "all rights reserved", 10, 0.5),
]

#: The expression after an SPDX tag ends with its line. `NONE` and `NOASSERTION` name no license.
SPDX = re.compile(r"spdx-license-identifier:([^\r\n]*)")
SPDX_TERM = re.compile(r"[ \t(]*([a-z0-9][a-z0-9.:+-]*)(?:[ \t]+with[ \t]+[a-z0-9.-]+)?[ \t)]*((?:or|and)(?=[ \t(]))?")
NO_LICENSE = {"none", "noassertion"}

_IN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool


def _pattern(phrase: str) -> str:
    """The expression for words in order; one that ends in `?` (other than `v?`) may be missing."""
    out = ""
    for part in re.findall(r"(?:\([^)]*\)|[^ (])+", phrase):
        optional = part.endswith("?")
        part = part.removesuffix("?").replace(" ", _BETWEEN)
        out += f"(?:(?:{part}){_BETWEEN})?" if optional else f"(?:{part}){_BETWEEN}"
    return out


def _rule(label: str, keyword: str, phrase: str, priority: int, confidence: float, base: bool = False) -> Rule:
    # the text gets a separator at its end, so that every word is followed by one
    return Rule(label, keyword, f"(?<!{_IN_WORD}){_pattern(phrase)}", priority, confidence, base)


def rules() -> list[Rule]:
    """All rules, highest priority first."""
    found = [_rule(*row, base=True) for row in BASE] + [_rule(*row) for row in STATEMENTS]
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(" | ")
        found += [_rule(label, keyword, f"{lead} {name}".strip(), *rest) for lead, *rest in LEADS]
    return sorted(found, key=lambda rule: -rule.priority)


class Match(NamedTuple):
    rule: Rule
    start: int
    end: int


def declared(text: str) -> Iterator[Match]:
    """The identifiers in SPDX tags of a lower-case text, such as `(mit or gpl-2.0-only with x)`.

    The identifier is the label, without what follows a version (`-only`, `-or-later`, `+`).
    """
    for tag in SPDX.finditer(text):
        start, at = tag.start(), tag.start(1)
        while term := SPDX_TERM.match(text, at, tag.end()):
            if term[1] not in NO_LICENSE:
                label = re.sub(r"(-only|-or-later|\+)?[.:-]*$", "", term[1], count=1)
                # like other matches, it reaches to the next word
                stop = re.compile(_BETWEEN).match(text, term.end(1))
                yield Match(Rule(label, "spdx", "", 50, 1.0, False), start, stop.end() if stop else term.end(1))
            start = at = term.end()
            if not term[2]:
                break


def unsuppressed(matches: list[Match]) -> list[Match]:
    """Matches, base ones aside, that don't lie inside one of higher priority or a longer one."""
    kept: list[Match] = []
    for match in sorted(matches, key=lambda m: (-m.rule.priority, m.start - m.end, m.start)):
        if match.rule.base or not any(k.start <= match.start and match.end <= k.end for k in kept if not k.rule.base):
            kept.append(match)
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: `doc_id, n_words`, and `matches` as an array of structs.

    A match has its `label`, whether it is one of the `base` phrases, its first word's number `word`
    (from 0), its byte span `start` to `stop`, and a `confidence`. Words are runs of letters, digits and
    non-ASCII characters; A-Z count as a-z. Null and empty texts have no words and no matches.
    """
    ordered = rules()
    names = sorted({rule.keyword for rule in ordered} | {"spdx"})
    keyword = pa.array(names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(rule.pattern) for rule in ordered]
        code = np.concatenate([w.split(texts, w.PLAIN).hash for texts in w.slices(keyword)])
        order = np.argsort(code)
        code, by_name = code[order], [[i for i, r in enumerate(ordered) if r.keyword == names[k]] for k in order]
        for batch in batches:
            for texts in w.slices(batch.column(1)):
                found = w.split(texts, w.PLAIN)
                place = np.minimum(np.searchsorted(code, found.hash), len(code) - 1)
                there = np.flatnonzero(code[place] == found.hash)
                text = np.searchsorted(found.cuts, there, side="right") - 1
                matches: list[list[dict]] = [[] for _ in range(len(texts))]
                for i in np.unique(text).tolist():
                    due = sorted({rule for k in np.unique(place[there[text == i]]) for rule in by_name[k]})
                    data = texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes().lower()
                    # one character per byte keeps places in step; bytes beyond ASCII stay word characters
                    plain = data.decode("latin-1") + " "
                    hits = [Match(ordered[r], *m.span()) for r in due for m in compiled[r].finditer(plain)]
                    hits += declared(plain)
                    starts = (found.start[found.cuts[i] : found.cuts[i + 1]] - texts.bounds[i]).tolist()
                    for rule, start, stop in sorted(unsuppressed(hits), key=lambda m: m.start):
                        matches[i].append({
                            "label": rule.label, "base": rule.base, "word": bisect_right(starts, start) - 1,
                            "start": start, "stop": min(stop, len(data)), "confidence": rule.confidence,
                        })
                kind = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("word", pa.int64()),
                                           ("start", pa.int64()), ("stop", pa.int64()), ("confidence", pa.float64())]))
                columns = [batch.column(0).slice(texts.first, len(texts)), pa.array(np.diff(found.cuts)), pa.array(matches, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "matches"])

    match = "struct<label string, base boolean, word long, start long, stop long, confidence double>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        scan, f"doc_id long, n_words long, matches array<{match}>"
    )
