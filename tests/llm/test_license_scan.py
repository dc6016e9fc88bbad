import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimladder.llm.license_rules import RULES, Rule
from claimladder.llm.license_scan import scan_licenses
from claimladder.llm.queries import license_scan
from tests.llm.brute_force import normalised_words
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_df,
    build_edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)

# These notices are synthetic test data and do not describe this file's license.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Photo: CC BY": ["cc-by"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General\n * Public License, version 3.": ["lgpl-3.0"],
    "GNU Affero General Public Licence": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version": ["gpl-2.0-or-later"],
    "LGPL-2.1 or GPLv3": ["gpl-3.0", "lgpl-2.1"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
    "SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "Copyright (c) 2019 Example Ltd. All rights reserved.": ["copyright", "reserved"],
    "SPDX-License-Identifier: AGPL-3.0+": ["agpl-3.0-or-later"],
    "C++ code, 3+4 files, under GPLv2+.": ["gpl-2.0-or-later"],
    "CC BY – NC – ND 4.0": ["cc-by-nc-nd-4.0"],
    "See the “MIT License”": ["mit"],
    "CC\xa0BY‑NC\xa04.0": ["cc-by-nc-4.0"],
    "Tous droits réservés": ["reserved"],
    "This is not licensed under the GNU General Public License": [],
    "Add me in CC by e-mail": [],
    "Er kam mit dem Apache-Hubschrauber, submit license plates": [],
}


def compute_expected_base(docs) -> Counter:
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    results = Counter()
    for doc_id, text in docs:
        words = normalised_words(text)
        matches = {
            pos: label
            for phrase, label in phrases.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        }
        first = min(matches, default=None)
        last = max(matches, default=None)
        labels = sorted(set(matches.values()))
        results[doc_id, len(words), len(matches), first, last, ",".join(labels)] += 1
    return results


def test_notices_get_their_most_specific_label(spark):
    result = scan_licenses(create_df(spark, enumerate(NOTICES))).collect()
    assert {row.text: row.licenses for row in result} == NOTICES
    assert all(
        (row.score > 0) == bool(row.licenses) and row.score <= 1 for row in result
    )


def test_keyword_prefilter_has_no_false_negatives():
    assert len(RULES) > 300
    fast_settings = settings(
        max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
    )
    for rule in RULES:

        @settings(fast_settings, suppress_health_check=list(HealthCheck))
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_passes_prefilter(text):
            assert any(f" {keyword}" in f" {text}" for keyword in rule.keywords), rule

        assert_passes_prefilter()
        assert not re.fullmatch(rule.pattern, "")


def test_keyword_prefilter_does_not_change_scan_results(spark, sample):
    docs = create_df(spark, [*enumerate(NOTICES), *read_sample_documents(sample)])
    rules_without_prefilter = [rule._replace(keywords=("",)) for rule in RULES]
    assert (
        scan_licenses(docs).collect()
        == scan_licenses(docs, rules_without_prefilter).collect()
    )


def test_unicode_punctuation_preserves_word_offsets_and_quotes(spark):
    (row,) = scan_licenses(
        create_df(spark, [(1, "Ages 3+ — “AGPL-3.0+” or «MIT\xa0License»")])
    ).collect()
    unsuppressed = [
        (match.start, match.end, match.quote)
        for match in row.detections
        if not match.is_suppressed
    ]
    assert (row.n_words, unsuppressed) == (
        9,
        [(3, 6, "AGPL-3.0+"), (8, 9, "MIT\xa0License")],
    )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    def make_rule(label: str, pattern: str, priority: int) -> Rule:
        return Rule(label, (pattern[0],), pattern, "name", priority, priority / 10)

    rules = [
        make_rule("inner", "b c", 1),
        make_rule("outer", "a b c", 1),
        make_rule("twin", "a b c", 1),
        make_rule("astride", "c d", 1),
    ]
    rules += [make_rule("long", "e f g", 1), make_rule("strong", "f", 2)]
    (row,) = scan_licenses(
        create_df(spark, [(1, "É: A, b c-d e F g")]), rules
    ).collect()
    assert (row.licenses, row.score) == (["astride", "outer", "strong"], 0.2)
    assert [
        (match.label, match.start, match.end, match.quote)
        for match in row.detections
        if match.is_suppressed
    ] == [
        ("twin", 1, 4, "A, b c"),
        ("inner", 2, 4, "b c"),
        ("long", 5, 8, "e F g"),
    ]


def test_query_reports_every_base_phrase(spark, sample, tmp_path):
    docs = [
        *read_sample_documents(sample),
        *build_edge_case_documents(),
        *enumerate(NOTICES),
        (7, "cc CC by_cc by\n" * 5000 + "cc byé"),
    ]
    create_df(spark, docs).write.parquet(str(tmp_path / "documents"))
    rows = license_scan(spark, str(tmp_path)).collect()
    assert to_multiset(
        rows, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    ) == compute_expected_base(docs)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )


def test_handles_conflicting_columns_and_empty_inputs(spark):
    input_df = with_conflicting_columns(
        create_df(spark, [(None, None), (1, "GPL")])
    ).withColumn("score", F.lit("old"))
    result = scan_licenses(input_df).collect()
    assert to_multiset(result, "doc_id", "score") == Counter([(None, 0.0), (1, 0.4)])
    assert_columns_preserved(result)
    assert scan_licenses(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(input_df, [])
