"""Test license matching by cosine similarity and license inheritance in directory trees."""

import math
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.license_templates import RIGHTS_RESERVED, get_standard_license_texts
from tillhouse.llm.licenses import scan_licenses

GPL_HEADER = """/* Copyright (C) 2020 A. Nobody. All rights reserved.
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */
int main() { return 0; }"""

BSD_3_HEADER = """Copyright 2010 the V8 project authors. All rights reserved.
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

    * Redistributions of source code must retain the above copyright
      notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above
      copyright notice, this list of conditions and the following
      disclaimer in the documentation and/or other materials provided
      with the distribution.
    * Neither the name of Google Inc. nor the names of its
      contributors may be used to endorse or promote products derived
      from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

GPL_2_OPENING = """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The licenses for most software are designed to take away your
freedom to share and change it.  By contrast, the GNU General Public
License is intended to guarantee your freedom to share and change free
software--to make sure the software is free for all its users.  This
General Public License applies to most of the Free Software
Foundation's software and to any other program whose authors commit to
using it.  (Some other Free Software Foundation software is covered by
the GNU Lesser General Public License instead.)  You can apply it to
your programs, too.
"""

GPL_2_HEADING = """
                    GNU GENERAL PUBLIC LICENSE
   TERMS AND CONDITIONS FOR COPYING, DISTRIBUTION AND MODIFICATION
"""

GPL_2_APPENDIX = """
    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def run_license_scan(spark, rows):
    files_df = spark.createDataFrame(
        list(rows), "doc_id bigint, path string, text string"
    )
    return scan_licenses(with_conflicting_columns(files_df))


def max_template_similarity(notice: str) -> float:
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z]+|[0-9]+(?:\.[0-9]+)?", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    templates = [count_terms(text) for _, text in set(get_standard_license_texts())]
    doc_freq = Counter(term for template in templates for term in template)

    def to_unit_tfidf(term_counts: Counter) -> dict:
        weights = {
            term: (1 + math.log(tf))
            * (1 + math.log((1 + len(templates)) / (1 + doc_freq[term])))
            for term, tf in term_counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice_vector = to_unit_tfidf(count_terms(notice))
    return max(
        sum(
            w * notice_vector.get(term, 0)
            for term, w in to_unit_tfidf(template).items()
        )
        for template in templates
    )


def test_detects_notices_anywhere_in_text(spark):
    reworded = "This tool is distributed under the Mozilla Public License 2.0"
    cases = {
        "Some prose. " * 100_000 + "\nReleased under the MIT License.": "MIT",
        "Words. Licensed under the Apache License, Version 2.0. More words.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "// SPDX-License-Identifier: BSD-3-Clause\ncode()": "BSD-3-Clause",
        "ALL RIGHTS RESERVED": RIGHTS_RESERVED,
        GPL_HEADER: "GPL-2.0",
        reworded: "MPL-2.0",
        **dict.fromkeys(
            ("I lost my driving license under the sofa.", "Nothing.", "", None)
        ),
    }
    rows = sorted(
        run_license_scan(
            spark, [(i, f"f{i}", text) for i, text in enumerate(cases)]
        ).collect()
    )
    assert [row.license for row in rows] == list(cases.values())
    assert rows[list(cases).index(reworded)].similarity == pytest.approx(
        max_template_similarity(reworded)
    )


def test_inherits_from_nearest_license_file(spark, any_size):
    mit = "MIT License\n\nCopyright (c) A. Nobody"
    isc = "Released under the ISC License"
    expected_by_file = {
        ("COPYING", GPL_HEADER): ("GPL-2.0", "own", "COPYING"),
        ("a/LICENSE.md", mit): ("MIT", "own", "a/LICENSE.md"),
        ("a/b/LICENSE", "see elsewhere"): ("MIT", "inherited", "a/LICENSE.md"),
        ("/a//b/./c/deep.py", None): ("MIT", "inherited", "a/LICENSE.md"),
        ("a/b/own.py", isc): ("ISC", "own", "a/b/own.py"),
        ("ab/other.py", ""): ("GPL-2.0", "inherited", "COPYING"),
        ("tie/LICENSE-2", isc): ("ISC", "own", "tie/LICENSE-2"),
        ("tie/LICENSE-1", isc): ("ISC", "own", "tie/LICENSE-1"),
        ("tie/license.py", "x"): ("ISC", "inherited", "tie/LICENSE-1"),
        (None, "no path"): (None, "none", None),
        (None, isc): ("ISC", "own", None),
    }
    rows = [(doc_id, *file) for doc_id, file in enumerate(expected_by_file)]
    rows += rows[:4]
    result_df = run_license_scan(spark, [*rows, (None, "ab/LICENSE", mit)]).drop(
        "path", "similarity"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *expected_by_file[path, text]) for doc_id, path, text in rows],
    )


def test_matches_multiline_headers_in_full(spark):
    bsd_2_header = re.sub(r"(?s) +\* Neither.*?permission\.\n", "", BSD_3_HEADER)
    code = "total = add(total, price)\n" * 200
    cases = {
        "This is free and unencumbered software released into the public\ndomain": "Unlicense"
    }
    for header, expected in (
        (BSD_3_HEADER, "BSD-3-Clause"),
        (bsd_2_header, "BSD-2-Clause"),
    ):
        variants = (
            header,
            "".join(f"// {line}\r\n" for line in header.splitlines()) + code,
            header.replace("    * ", "\n* "),
            code + header.replace("\n\n", "\n") + code,
        )
        cases.update(dict.fromkeys(variants, expected))
    rows = sorted(
        run_license_scan(
            spark, [(i, f"f{i}", text) for i, text in enumerate(cases)]
        ).collect()
    )
    assert [row.license for row in rows] == list(cases.values())
    assert min(row.similarity for row in rows) > 0.9


def test_reads_version_line_following_license_title(spark):
    texts = (
        GPL_2_OPENING,
        GPL_2_OPENING + GPL_2_APPENDIX,
        GPL_2_OPENING + GPL_2_HEADING,
        GPL_2_OPENING.replace("LICENSE\n", "LICENSE\n\n"),
    )
    rows = [(i, f"{i}/COPYING", text) for i, text in enumerate(texts)]
    rows += [(i + len(texts), f"{i}/src/main.c", "int x;") for i in range(len(texts))]
    result_df = run_license_scan(spark, rows).select("license", "origin")
    assert_same_rows(
        result_df, [("GPL-2.0", "own"), ("GPL-2.0", "inherited")] * len(texts)
    )


def test_handles_empty_input(spark):
    assert run_license_scan(spark, []).isEmpty()
