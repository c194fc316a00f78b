"""Detect the licences a document declares using sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences, and those containing a legal term are normalised and matched against
known licence sentences. This produces a sequence of identifiers such as ``MIT_GRANT MIT_NOTICE AS_IS``.
Licence rules are sequences of identifiers. They are applied in order, and each consumes the sentences
it matches, so the four-clause BSD text is not also reported as the two-clause one.

The scan is a single projection of built-in functions, so it needs no shuffle and no Python worker.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

UNKNOWN = "UNKNOWN"

# Lowercase keyword stems. Every licence sentence contains at least one.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "liab",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
    "endorse",
    "advertising",
    "misrepresent",
    "altered",
)

# (pattern, replacement) pairs, applied in order to normalise spelling in a lowercase sentence.
NORMALISATION_RULES = (
    (r"©|\(c\)(?= ?\d{4})", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]+", " "),
    (r" +", " "),
    (r"licenc", "licens"),
    (r"(gnu )?(lesser|library) (general )?public license", "lgpl"),
    (r"(gnu )?affero (general )?public license", "agpl"),
    (r"(gnu )?general public license", "gpl"),
    (r"(gnu )?free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative ?commons( org)?( licenses?)? (attribution|by)\b", "cc by"),
    (r"creative ?commons( org publicdomain)? zero", "cc0"),
    (r"non ?commercial", "nc"),
    (r"no ?deriv(ative)?s?( works)?", "nd"),
    (r"share ?alike", "sa"),
    (r"(\bversion |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    (r" +", " "),
    (r"(?<=\d)\.0\b", ""),
)

_PUBLISHER_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_OR_LATER_PATTERN = (
    r"(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"
)
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("2.0", "2.1", "3.0"),
    "GPL": ("1.0", "2.0", "3.0"),
    "GFDL": ("1.2", "1.3"),
}
_CC_TERMS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(number: str) -> str:
    return " " + number.removesuffix(".0").replace(".", r"\.") + r"(?![.\d])"


def _abbreviation_pattern(name: str) -> str:
    """Build a regex for a name shared with an institution (e.g. MIT), matching only where it denotes a licence."""
    return rf"{name}(?= licens| or | and |$)|(?<=under |^ license |identifier ){name}"


# Licences that a single sentence can declare by name, as SPDX identifier -> regex for the normalised name.
# Unversioned names have no SPDX identifier and get a custom LicenseRef. Longer names come first.
NAMES = {
    **{
        f"{family}-{version}-{id_suffix}": f"{family.lower()}{_PUBLISHER_PATTERN}{_version_pattern(version)}{suffix_pattern}"
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for id_suffix, suffix_pattern in (
            ("or-later", _OR_LATER_PATTERN),
            ("only", f"(?!{_OR_LATER_PATTERN})"),
        )
    },
    **{
        f"CC-{terms}-{version}": f"cc {terms.lower().replace('-', ' ')}(?: license)?{_version_pattern(version)}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": "cc0",
    "Apache-2.0": "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    "MPL-2.0": "mpl" + _version_pattern("2.0"),
    "EPL-1.0": "epl" + _version_pattern("1.0"),
    "EPL-2.0": "epl" + _version_pattern("2.0"),
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSL-1.0": "boost software license",
    "MIT": _abbreviation_pattern("mit"),
    "ISC": _abbreviation_pattern("isc"),
    "Zlib": "zlib license",
    "Unlicense": "unlicense",
    **{
        f"LicenseRef-{family}": family.lower()
        for family in (*_GNU_VERSIONS, "MPL", "EPL")
    },
    **{
        f"LicenseRef-CC-{terms}": f"cc {terms.lower().replace('-', ' ')}"
        for terms in _CC_TERMS
    },
    "LicenseRef-Apache": _abbreviation_pattern("apache"),
    "LicenseRef-BSD": _abbreviation_pattern("bsd"),
}

# A licence is declared when its name is the object of a grant, or a title. Names appear here as #<index> placeholders.
_FILLER_WORDS_PATTERN = r"(?: (?:the|an?|either|both|terms|and conditions|of|gnu|creative commons|permissive|open source))*"
_NAME_LIST_PATTERN = rf"{_FILLER_WORDS_PATTERN} #\d+(?:(?: (?:licenses?|only|or|and|at your option|under))*{_FILLER_WORDS_PATTERN} #\d+)*"
_VERB_PATTERN = r"(?:licensed|released|distributed|published|available|provided|offered|shared|covered|governed)"
_GRANT_PATTERN = rf"(?:{_VERB_PATTERN}(?: \w+){{0,5}}? under|(?:licensed|released|available) as|(?:covered|governed) by)"
DECLARATION_PATTERN = (
    rf"\b(?:not|never|no longer|isn t|aren t)(?: \w+)? {_GRANT_PATTERN}{_NAME_LIST_PATTERN}"
    rf"|((?:\b{_GRANT_PATTERN}|(?<!not )\b(?:under|subject to)(?= the terms)|^ (?:spdx )?license(?: identifier)?){_NAME_LIST_PATTERN}"
    r"|^(?: the| gnu)? #\d+(?=(?: (?:licensed?|international|public|#\d+|\w+ \d+|\d+))*(?:$| https? | copyright ))"
    r"|(?<! not) #\d+(?= licensed$))"
)

# Regexes for known licence sentences after normalisation. The first match determines the sentence identifier.
LICENCE_SENTENCES = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice (?:\\w+ ){0,4}shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions? of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions? in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?:is|are|dedicated|released|placed) (?:in|into|to) the public domain",
    "AS_IS": "(?:provided|distributed) (?:\\w+ ){0,8}as is\\b|without any warranty",
    "NO_LIABILITY": "in no event (?:shall|will) ",
    "SEE_LICENSE": "(?:obtain|received) a copy of the |^see the (?:[al]?gpl|license) for ",
    "ALL_RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": "^copyright ",
}

# (licence, consecutive sentence identifiers) pairs, in priority order.
LICENCE_RULES = (
    (
        "BSD-4-Clause",
        ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_ADVERTISING", "BSD_ENDORSEMENT"),
    ),
    ("BSD-3-Clause", ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY", "BSD_ENDORSEMENT")),
    ("BSD-2-Clause", ("BSD_GRANT", "BSD_SOURCE", "BSD_BINARY")),
    ("MIT", ("MIT_GRANT", "MIT_NOTICE")),
    ("MIT-0", ("MIT_GRANT", "AS_IS")),
    ("ISC", ("ISC_GRANT", "AS_IS")),
    ("Zlib", ("ZLIB_GRANT", "ZLIB_ORIGIN", "ZLIB_ALTERED")),
    ("Unlicense", ("UNLICENSE_GRANT",)),
    *((licence, (f"NAMES:{licence}",)) for licence in NAMES),
    ("LicenseRef-Public-Domain", ("PUBLIC_DOMAIN",)),
    ("LicenseRef-All-Rights-Reserved", ("ALL_RIGHTS_RESERVED",)),
)

# A sentence ends at terminal punctuation followed by whitespace (except the "v." before a version), at a colon
# that ends a line, or at a blank line. A single newline is not a boundary, since licence texts are hard-wrapped.
_SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.)[\"')]*\s+|:[ \t\r]*\n|\n[ \t\r#*/;-]*\n|(?<=met|restrictions): "
)
# A tag such as "License: MIT" is treated as a separate sentence, regardless of the surrounding lines.
_LICENCE_TAG_PATTERN = r"(?m)(spdx-license-identifier:|^[^\w\n]{0,9}(?:licen[cs]e[ \t]*:|@licen[cs]e ))[ \t]*(\S.*)"


def _has_legal_terms(lower_case: Column) -> Column:
    return exists(lit(list(LEGAL_STEMS)), lower_case.contains)


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _extract_identifiers(sentence: Column) -> Column:
    """Return a normalised sentence's identifiers: one per declared licence, else a known sentence id or ``UNKNOWN``."""
    with_placeholders = concat(lit(" "), sentence)
    for index, name_pattern in enumerate(NAMES.values()):
        with_placeholders = regexp_replace(
            with_placeholders, rf"\b(?:{name_pattern})\b", f"#{index}"
        )
    declarations = array_join(
        regexp_extract_all(with_placeholders, lit(DECLARATION_PATTERN), 1), ""
    )
    identifiers = lit([f"NAMES:{licence}" for licence in NAMES])
    declared_ids = transform(
        regexp_extract_all(declarations, lit(r"#(\d+)")),
        lambda name_index: get(identifiers, name_index.cast("int")),
    )
    declared_ids_str = array_join(declared_ids, " ")
    known_sentence_ids = [
        when(sentence.rlike(pattern), identifier)
        for identifier, pattern in LICENCE_SENTENCES.items()
    ]
    return split(
        coalesce(nullif(declared_ids_str, lit("")), *known_sentence_ids, lit(UNKNOWN)),
        " ",
    )


def _apply_rule(state: Column, rule: Column) -> Column:
    """If the rule matches, remove its sentences from ``state["left"]`` and append its licence to ``state["found"]``."""
    updated_state = struct(
        replace(state["left"], rule["sentences"], lit("<>")).alias("left"),
        array_append(state["found"], rule["licence"]).alias("found"),
    )
    return when(state["left"].contains(rule["sentences"]), updated_state).otherwise(
        state
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, ``sentence_ids`` in document order and ``n_unknown`` for each row.

    ``n_unknown`` counts sentences that contain legal terms but match no known pattern, for manual review.
    A null or empty text yields empty arrays, and long texts are not truncated. Rows are processed independently,
    so null ids and duplicate rows do not matter. Other columns are ignored, and empty input returns no rows.
    """
    rules = arrays_zip(
        lit([licence for licence, _ in LICENCE_RULES]),
        lit(
            [
                "".join(f"<{identifier}>" for identifier in identifiers)
                for _, identifiers in LICENCE_RULES
            ]
        ),
    ).cast("array<struct<licence string, sentences string>>")
    empty_array = array().cast("array<string>")

    lower_case = col("lower_case")
    sentences = split(
        regexp_replace(lower_case, _LICENCE_TAG_PATTERN, "\n\n$1 $2\n\n"),
        _SENTENCE_END_PATTERN,
    )
    legal_sentences = when(
        _has_legal_terms(lower_case), F.filter(sentences, _has_legal_terms)
    )
    sentence_ids = flatten(
        transform(transform(legal_sentences, _normalise_sentence), _extract_identifiers)
    )
    id_sequence = concat(lit("<"), array_join("sentence_ids", "><"), lit(">"))
    matched_licences = aggregate(
        rules,
        struct(id_sequence.alias("left"), empty_array.alias("found")),
        _apply_rule,
    )["found"]
    return (
        docs.select("doc_id", lower("text").alias("lower_case"))
        .select("doc_id", coalesce(sentence_ids, empty_array).alias("sentence_ids"))
        .select(
            "doc_id",
            when(size("sentence_ids") > 0, sort_array(array_distinct(matched_licences)))
            .otherwise(empty_array)
            .alias("licenses"),
            "sentence_ids",
            size(
                F.filter("sentence_ids", lambda identifier: identifier == UNKNOWN)
            ).alias("n_unknown"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared by each document in ``data_dir``."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
