"""Tests for quality filtering, licence detection and pseudonymisation. All people, numbers and keys are synthetic."""

import datetime
import hashlib
import random
import re
from functools import partial

import numpy as np
import pytest

from tallyglass.llm import licences, pseudonyms, quality
from tests.llm import brute_force
from tests.llm.conftest import make_documents_df, generate_text
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    read_rows,
    settings,
    table,
    collect_tuples,
)

BSD_LICENSE = """ * Copyright (c) 2020 Made-Up Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = " * 3. The names may not be used to endorse or promote products derived from this software."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "


def test_quality_decisions_match_held_out_labels(spark, data_dir, corpus):
    actual = collect_tuples(quality.document_quality(spark, data_dir))
    assert_rows_equal(
        [row[:7] for row in actual],
        [(doc_id, *brute_force.base_statistics(text)) for doc_id, text in corpus],
    )
    assert not any(failed and kept for *_, failed, kept, _, _ in actual)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    junk_kept, clean_kept = (
        [row[7] for row in actual if not row[6] and labels.get(row[0]) == label]
        for label in (0, 1)
    )
    assert np.mean(clean_kept) >= 0.99 and np.mean(junk_kept) <= 0.1


def test_robust_estimate_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    n_features = len(quality.TOLERANCES)
    mixing = np.eye(n_features) + 0.5 * np.eye(n_features, k=1)
    vectors = np.vstack(
        [
            rng.normal(size=(4000, n_features)) @ mixing,
            rng.normal(12, 1, size=(2000, n_features)),
        ]
    )
    vectors_df = table(
        spark,
        "population string, vector array<double>",
        [("all", vector) for vector in vectors.tolist()],
    )
    ((_, centre, upper_triangle, _),) = quality.fit_robust_estimates(
        vectors_df
    ).collect()
    precision = np.zeros((n_features, n_features))
    precision[np.triu_indices(n_features)] = precision.T[
        np.triu_indices(n_features)
    ] = upper_triangle
    assert np.abs(centre).max() < 0.15
    assert all(
        0.5 < value < 1.1 for value in np.linalg.eigvalsh(mixing @ precision @ mixing.T)
    )


def test_quality_is_evaluated_per_source_and_handles_edge_cases(
    spark, odd_rows, either_plan
):
    rows = [(i, generate_text(i, 120), None, "prose") for i in range(100, 220)]
    rows += [
        (i, generate_text(i, 120).upper(), None, "headlines") for i in range(300, 360)
    ]
    for i, source in enumerate(("prose", "headlines", "rare")):
        rows.append((400 + i, generate_text(i, 120).upper(), None, source))
    actual = collect_tuples(
        quality.evaluate_quality(make_documents_df(spark, rows + odd_rows))
    )
    assert_rows_equal(
        [row[:7] for row in actual],
        [(row[0], *brute_force.base_statistics(row[1])) for row in rows + odd_rows],
    )
    assert {row[0] for row in actual if not row[6] and not row[7]} == {400, 402}


def test_single_valid_document_has_zero_distance(spark):
    result_df = quality.evaluate_quality(
        make_documents_df(spark, [(1, generate_text(1, 19)), (2, generate_text(1, 20))])
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept", "distance"),
        [(1, False, None), (2, True, 0.0)],
    )


def test_distances_and_decisions_match_reference_concentration_steps(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_rows(data_dir, "documents")
    ]
    tolerances = list(quality.TOLERANCES.values())
    factor = quality.consistency_factor(0.5)
    expected = brute_force.quality_distances(
        rows, tolerances, factor, quality.PRIOR_DOCUMENTS
    )
    actual = (
        quality.document_quality(spark, data_dir).where("NOT base_failed").collect()
    )
    assert {row.doc_id: row.kept for row in actual} == {
        doc_id: distances[1] <= 7 for doc_id, distances in expected.items()
    }
    # Spark aggregates narrow distance bins while the reference sorts, so a small group may converge on a different half-sample.
    reference = np.array([expected[row.doc_id] for row in actual])
    errors = np.abs(
        reference - [[row.language_distance, row.distance] for row in actual]
    )
    assert errors.mean() < 0.03 and (errors < 0.4 + 0.05 * reference).all()


def test_source_distances_are_stable_when_one_document_is_added(spark):
    rows = [(i, generate_text(i, 120), "en", "prose") for i in range(300)]
    sizes = (1, 5, 9, 10, 49, 50)
    rows += [
        (1000 * n + i, generate_text(i, 120).replace(" ", "## "), "en", f"junk {n}")
        for n in sizes
        for i in range(n)
    ]
    rows_by_id = {
        row.doc_id: row
        for row in quality.evaluate_quality(make_documents_df(spark, rows)).collect()
    }
    distances = [rows_by_id[1000 * size].distance for size in sizes]
    assert (
        distances == sorted(distances, reverse=True)
        and distances[-2] < 1.05 * distances[-1]
    )
    assert [rows_by_id[49_000 + i].kept for i in range(49)] == [
        rows_by_id[50_000 + i].kept for i in range(49)
    ]
    assert all(
        (row.language_distance > 7) == (doc_id >= 1000)
        for doc_id, row in rows_by_id.items()
    )


def test_rejects_low_quality_document_in_small_corpus(spark):
    rows = [
        (i, generate_text(i, 120).replace(" ", "## " if i == 5 else " "))
        for i in range(6)
    ]
    result_df = quality.evaluate_quality(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(i, i < 5) for i in range(6)]
    )


def test_detects_licences_from_ordered_sentences(spark, odd_rows):
    cases = {
        BSD_LICENSE: ["BSD-2-Clause", "LicenseRef-All-Rights-Reserved"],
        BSD_LICENSE
        + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        MIT_GRANT + MIT_NOTICE: ["MIT"],
        MIT_NOTICE + MIT_GRANT: [],
        'Licensed under the Apache Licence, Version 2.0 (the "License"); you may not use this file.': [
            "Apache-2.0"
        ],
        "You can redistribute it under the terms of the GNU General Public License as published by the Free "
        "Software Foundation; either version 2 of the License, or "
        "(at your option) any later version.": ["GPL-2.0-or-later"],
        "Released under the GNU Lesser General Public License v2.1.": ["LGPL-2.1-only"],
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "SPDX-License-Identifier: MIT OR GPL-3.0+": ["GPL-3.0-or-later", "MIT"],
        "Text is available under Creative Commons Attribution-NonCommercial-ShareAlike 4.0.": [
            "CC-BY-NC-SA-4.0"
        ],
        "This is not licensed under the MIT License.": [],
        "We compared the MIT license with others, and a pilot lost their licence.": [],
        "// main.c\n// SPDX-License-Identifier: MIT\nint main;": ["MIT"],
        "#!/bin/sh\n# Copyright 2020 Nobody\n# SPDX-License-Identifier: GPL-2.0-only OR ISC": [
            "GPL-2.0-only",
            "ISC",
        ],
        "Author: Nobody\nLicense: MIT\nVersion: 3": ["MIT"],
        "The MIT License (MIT)\n\nCopyright 2020 Nobody": ["MIT"],
        "Copyright 2020, published by the MIT Press": [],
        "Provided by the MIT Media Lab, all rights reserved": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "Licensed under the GPL v3 and not under the MIT License": ["GPL-3.0-only"],
        "Licensed under the GPL": ["LicenseRef-GPL"],
        "Licensed under CC BY-SA": ["LicenseRef-CC-BY-SA"],
        f"{generate_text(1, 50_000)}\nLicensed under CC BY 4.0": ["CC-BY-4.0"],
    }
    result_df = licences.scan_licences(
        make_documents_df(spark, odd_rows + list(enumerate(cases, 100)))
    )
    expected = [(row[0], []) for row in odd_rows] + list(enumerate(cases.values(), 100))
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
    assert not any(
        word in get_physical_plan(result_df) for word in ("Python", "Arrow", "Pandas")
    )


def test_licence_scan_matches_reference_on_random_sentence_sequences(spark):
    sentences = {
        "MIT_GRANT": MIT_GRANT,
        "MIT_NOTICE": MIT_NOTICE,
        "BSD_GRANT": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "BSD_SOURCE": "Redistributions of source code must retain the above copyright notice.",
        "BSD_BINARY": "Redistributions in binary form must reproduce the above copyright notice.",
        "BSD_ENDORSEMENT": BSD_ENDORSEMENT_CLAUSE[6:],
        "AS_IS": 'The software is provided "as is", without warranty of any kind.',
        "NAMES:MPL-2.0": "Licensed under the Mozilla Public Licence version 2.0.",
        "UNKNOWN": "The pilot's licence was lost.",
        None: "It rained.",
    }
    sequences = [[label] for label in sentences] + [
        list(seq) for _, seq in licences.LICENCE_RULES if set(seq) <= set(sentences)
    ]
    rng, rows, expected = random.Random(0), [], []
    for doc_id in range(150):
        labels = [
            label for seq in rng.choices(sequences, k=rng.randrange(5)) for label in seq
        ]
        words = " ".join(sentences[label] for label in labels).split()
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" "] * 9 + ["\n", "\n * ", "  "])
                    for word in words
                ),
            )
        )
        unmatched = [label for label in labels if label]
        detected = set()
        for licence, seq in licences.LICENCE_RULES:
            for start in range(len(unmatched)):
                if tuple(unmatched[start : start + len(seq)]) == seq:
                    unmatched[start : start + len(seq)] = [""] * len(seq)
                    detected.add(licence)
        expected.append(
            (
                doc_id,
                sorted(detected),
                [label for label in labels if label],
                labels.count("UNKNOWN"),
            )
        )
    assert_rows_equal(licences.scan_licences(make_documents_df(spark, rows)), expected)


def test_detects_all_licence_notices_in_corpus(spark, data_dir, corpus):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public",
        "LicenseRef-All-Rights-Reserved": "All rights",
        "MIT": "MIT License",
    }
    expected = [
        (doc_id, [name for name, marker in markers.items() if marker in text])
        for doc_id, text in corpus
    ]
    assert_rows_equal(
        licences.document_licences(spark, data_dir).select("doc_id", "licenses"),
        expected,
    )


@pytest.mark.parametrize("size", [1, 2, 10, 97, 256])
def test_feistel_network_is_an_invertible_permutation(size):
    permute = partial(pseudonyms.feistel, size=size, tweak="t", key=b"key")
    permuted = list(map(permute, range(size)))
    assert (
        [permute(value, reverse=True) for value in permuted]
        == sorted(permuted)
        == list(range(size))
    )
    assert size < 10 or permuted != [
        permute(value, key=b"other") for value in range(size)
    ]


def test_pseudonyms_are_format_preserving_valid_consistent_and_reversible(
    spark, odd_rows
):
    variants_by_type = {
        "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        "phone": ["+1 (415) 555-0100", "415.555.0100"],
        "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
        "ssn": ["078-05-1120", "078 05 1120"],
        "email": ["Jo.Doe7@example.org", "jo.doe7@example.org"],
        "date": ["2024-02-29", "2024/02/29"],
    }
    other_pii = [
        ("ip", "192.0.2.1"),
        ("phone", "+44 20 7946 0958"),
        ("date", "29/02/2024"),
        ("date", "March 5, 1980"),
    ]
    other_pii += [
        ("date", "12-03-1985"),
        ("date", "Jan. 5, 1990"),
        ("email", "Иван@пример.рф"),
    ]
    other_pii += [
        ("email", "张三@example.cn"),
        ("secret", 'token = "MadeUpMadeUp"'),
        ("secret", "DB_PASSWORD: made-up-1"),
    ]
    other_pii += [("secret", "Bearer " + "a1" * 120)]
    pii_values = [
        (pii_type, value)
        for pii_type, variants in variants_by_type.items()
        for value in variants
    ] + other_pii
    invalid = "4111111111111112 2023-02-29 256.1.1.1 1.2.3.4.5 666-12-3456 GB00WEST12345698765432 x4111111111111111"
    rows = [
        (i, f"{'7 ' * 17 * i}see {value}.")
        for i, (_, value) in enumerate(pii_values, 100)
    ]
    non_pii_rows = [
        *odd_rows,
        (99, invalid),
        (98, "token = get_token_v2(x); max_token = 12345678"),
    ]

    pseudonymised_df = pseudonyms.pseudonymise(
        make_documents_df(spark, rows + non_pii_rows), "made-up key"
    )
    actual = collect_tuples(pseudonymised_df.select("doc_id", "text", "pii_counts"))
    assert_rows_equal([row[:2] for row in actual if not row[2]], non_pii_rows)
    replacements = {}
    for (pii_type, value), (_, text, counts) in zip(
        pii_values, sorted(row for row in actual if row[2]), strict=True
    ):
        replacements[value] = text.split("see ")[1][:-1]
        assert counts == [(pii_type, 1)] and replacements[value] != value
    for variants in variants_by_type.values():
        assert (
            len(
                {
                    re.sub(r"\W|@.*", "", replacements[value].lower())[-10:]
                    for value in variants
                }
            )
            == 1
        )
        assert all(
            re.sub(r"\w", "_", replacements[value]) == re.sub(r"\w", "_", value)
            for value in variants
        )
    restored_df = pseudonyms.pseudonymise(pseudonymised_df, "made-up key", reverse=True)
    assert_rows_equal(restored_df.select("doc_id", "text"), rows + non_pii_rows)


def test_replaces_pii_regardless_of_surrounding_text(spark):
    cases = [
        ("{} BIC GKCCBEBB", "BE68 5390 0754 7034"),
        ("{} 2024", "BE68 5390 0754 7034"),
        ("in 2024 {} was used", "4111 1111 1111 1111"),
        ("order 5000 {}", "4111 1111 1111 1111"),
        ("{} 12/27", "2223 0031 2200 3222"),
        ("call {} now", "415 555 0100"),
        ("born {}.", "5 Sept 1990"),
        ("{0}-{0}", "192.0.2.1"),
        ("{0}-{0}", "01.02.2020"),
        ("from {}: refused", "2001:db8::1"),
        ("<{}>", "José.İz@bücher.example"),
    ]
    rows = list(
        enumerate(
            text
            for template, value in cases
            for text in (value, template.format(value))
        )
    )
    actual = dict(
        collect_tuples(
            pseudonyms.pseudonymise(
                make_documents_df(spark, rows), "made-up key"
            ).select("doc_id", "text")
        )
    )
    for i, (template, value) in enumerate(cases):
        assert actual[2 * i][:6] != value[:6] and actual[2 * i + 1] == template.format(
            actual[2 * i]
        )


def test_trunk_prefix_does_not_change_phone_pseudonym(spark):
    rows = [(0, "+44 20 7946 0958"), (1, "+44 (0)20 7946 0958")]
    actual = dict(
        collect_tuples(
            pseudonyms.pseudonymise(
                make_documents_df(spark, rows), "made-up key"
            ).select("doc_id", "text")
        )
    )
    assert rows[0][1] != actual[0] == actual[1].replace("+44 (0)", "+44 ")


def test_prefiltered_pii_search_matches_full_scan(spark):
    values = [
        "4111 1111 1111 1111",
        "4111",
        "March 5, 1980",
        "x" * 60 + "@" + "y" * 60 + ".org",
        "1.2.3.4",
        "=",
        "7",
    ]
    values += [
        'api_key="' + "MadeUp" * 40 + '"',
        "GB82 WEST 1234 5698 7654 32",
        "078-05-1120",
        "2023-02-29",
    ]
    rng = random.Random(0)
    texts = [
        "".join(
            f"{generate_text(i, 300)[: rng.choice([0, 3, 640, 690, 1350])]} {rng.choice(values)} "
            for _ in range(9)
        )
        for i in range(60)
    ]
    permute = partial(pseudonyms.feistel, key=hashlib.sha256(b"made-up key").digest())

    def pseudonymise_by_full_scan(text):
        result, pos = "", 0
        while pos < len(text):
            match = pseudonyms.PII_CANDIDATE_PATTERN.match(text, pos)
            pseudonym = match and pseudonyms.PSEUDONYMISERS[match.lastgroup](
                match[0], permute
            )
            result = result + (pseudonym or text[pos])
            pos = match.end() if pseudonym else pos + 1
        return result

    result_df = pseudonyms.pseudonymise(
        make_documents_df(spark, list(enumerate(texts))), "made-up key"
    )
    assert_rows_equal(
        result_df.select("doc_id", "text"),
        enumerate(map(pseudonymise_by_full_scan, texts)),
    )


def test_missing_secret_raises_or_uses_ephemeral_key(spark, data_dir, monkeypatch):
    monkeypatch.delenv(pseudonyms.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.pseudonymised_documents(spark, data_dir)
    with pytest.warns(UserWarning, match="this run only"):
        assert re.fullmatch(
            "[0-9a-f]{64}", pseudonyms.get_session_key(spark, required=False)
        )


def test_date_pseudonym_is_consistent_across_formats(spark):
    def format_variants(day):
        d = day.day
        m = day.month
        y = day.year
        name = pseudonyms.MONTHS[day.month - 1]
        ordinal = "th" if 10 < d < 14 else {1: "st", 2: "nd", 3: "rd"}.get(d % 10, "th")
        return (
            f"{day}; {m}/{d}/{y}; {m:02}/{d:02}/{y}; {d}.{m}.{y}; {y}/{m}/{d}; {d} {name[:3]} {y}; {d:02} {name} {y}; "
            f"{d:02}-{name[:3]}-{y}; {name[:3]} {d}, {y}; {name} {d}{ordinal} {y}; {d}{ordinal} of {name} {y}"
        )

    dates = [datetime.date(1950 + i, 3, 1 + i % 9) for i in range(100)]
    docs_df = make_documents_df(spark, list(enumerate(map(format_variants, dates))))
    pseudonymised_df = pseudonyms.pseudonymise(docs_df, "made-up key")
    for doc_id, text in collect_tuples(pseudonymised_df.select("doc_id", "text")):
        assert (
            text
            == format_variants(datetime.date.fromisoformat(text[:10]))
            != format_variants(dates[doc_id])
        )
    restored_df = pseudonyms.pseudonymise(pseudonymised_df, "made-up key", reverse=True)
    assert [
        text[:10]
        for _, text in sorted(collect_tuples(restored_df.select("doc_id", "text")))
    ] == list(map(str, dates))


def test_replaces_all_pii_in_corpus(spark, data_dir, corpus):
    pii_pattern = re.compile(
        r'[a-z]+\.\d\d@|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b4\d{15}|= "\w{40}"'
    )
    with settings(spark, {pseudonyms.SECRET_CONFIG_KEY: "made-up key"}):
        actual = dict(
            collect_tuples(
                pseudonyms.pseudonymised_documents(spark, data_dir).select(
                    "doc_id", "text"
                )
            )
        )
    for doc_id, text in corpus:
        pii_values = [
            v
            for v in pii_pattern.findall(text)
            if not v.isdigit() or pseudonyms.luhn_check_digit(v[:-1]) == v[-1]
        ]
        assert not any(value in actual[doc_id] for value in pii_values) and (
            pii_values or actual[doc_id] == text
        )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    pseudonymised_df = pseudonyms.pseudonymise(empty_df, "made-up key")
    for result_df in (
        quality.evaluate_quality(empty_df),
        licences.scan_licences(empty_df),
        pseudonymised_df,
    ):
        assert_rows_equal(result_df, [])
