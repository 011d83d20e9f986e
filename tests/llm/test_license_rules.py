"""License rules on written-out cases; URL rules against a plain search."""

import random
import re

from keyfold.llm.licenses import rules, scan_licenses
from keyfold.llm.url_rules import judge_urls


def found(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.matches for r in scan_licenses(table).orderBy("doc_id").collect()]


def test_license_labels(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "SPDX-License-Identifier: MIT License": ["mit"],
        "é Released under the MIT License.": ["mit"],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
        "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
        "Copyright (c) 2020 A. All rights reserved": ["copyright", "reserved"],
        "submit licenses, the limit license.": [],
        "Boost Software License - Version 1.0": ["bsl-1.0"],
        "": [],
        None: [],
    }
    for (text, labels), matches in zip(cases.items(), found(spark, cases)):
        assert sorted({m.label for m in matches}) == labels, text
    assert len(rules()) > 200


def test_spdx_tags(spark):
    cases = {
        "// SPDX-License-Identifier: MIT\nint main": ["mit"],
        "# SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "/* SPDX-License-Identifier: MPL-2.0 */": ["mpl-2.0"],
        "<!-- SPDX-License-Identifier: EPL-2.0 -->": ["epl-2.0"],
        "SPDX-License-Identifier: ISC\r\nor MIT": ["isc"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT-0": ["gpl-2.0", "mit-0"],
        "SPDX-License-Identifier: LGPL-2.1+": ["lgpl-2.1"],
        "SPDX-License-Identifier: NOASSERTION": [],
    }
    for (text, labels), matches in zip(cases.items(), found(spark, cases)):
        assert sorted(m.label for m in matches) == labels, text


def test_base_phrases(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["CC", "by", "all", "rights", "reserved", "é", "general", "public", "license", "x"])
                     + rng.choice([" ", "-", "\n\n", ", ", ""]) for _ in range(60)) for _ in range(200)]
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for text, matches in zip(texts, found(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        wanted = sorted((i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p)] == p)
        assert sorted((m.word, m.label) for m in matches if m.base) == wanted


def test_url_rules(spark):
    rng = random.Random(8)
    hosts = ["net", "Example.net", "a.example.net", "b.a.example.net", "example.com", "xexample.net", "org", "", "a..net"]
    ends = ["", "/", "/en/", "/en/1", "/fr/x?/en/", "?q", "#/en/"]
    urls = [f"{rng.choice(['http', 'x://y'])}://{rng.choice(hosts)}{rng.choice(ends)}" for _ in range(600)]
    urls += [None, "", "example.net/en/"] + ["https://hot.example.net/en/"] * 500
    table = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/", "block"),
             ("example.com", "", "block"), ("org", "/", "allow"), (None, "/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(6)
    given = spark.createDataFrame(table, "host string, path string, verdict string")
    got = judge_urls(pages, given).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "").groups() if "://" in (urls[row.page_id] or "") else ("", "")
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in table if h and path.startswith(p) and f".{host}".endswith(f".{h}")]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *max(fits, default=(0, 0, None, "allow"))[2:])
    assert judge_urls(pages.limit(0), given).count() == 0
    assert judge_urls(pages, given.limit(0)).filter("verdict = 'allow'").count() == len(urls)
