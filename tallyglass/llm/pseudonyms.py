"""Replace personally identifiable information (PII) in text with format-preserving pseudonyms.

Candidates are matched by regex and then validated with check digit, range or calendar checks.
Each value's index among all valid values of its format is permuted by a keyed Feistel network, and the value
at the new index is formatted like the original. As a result, pseudonyms pass the same validation,
equal values get equal pseudonyms across documents without a lookup table or shuffle, distinct
values never collide, and the originals can be restored with the key.
"""

import datetime
import hashlib
import ipaddress
import math
import os
import re
import secrets
import string
import warnings
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    map_values,
    try_element_at,
    when,
    zeroifnull,
)

from tallyglass.plans.skew import repartition_if_small

# Session config entry that holds the key. Spark redacts entries with "secret" in their name from its logs.
SECRET_CONFIG_KEY = "spark.tallyglass.pseudonymSecret"
# Fallback environment variable for the key.
SECRET_ENV_VAR = "TALLYGLASS_PSEUDONYM_SECRET"

FEISTEL_ROUNDS = 10
FIRST_DAY = datetime.date(1900, 1, 1)
LAST_DAY = datetime.date(2099, 12, 31)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Each character is replaced within its own alphabet: digits, Latin, Cyrillic, Greek or Chinese.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "".join(map(chr, range(0x4E00, 0x9FA6))),
)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

_MONTH_ABBREVIATIONS = [month[:3] for month in MONTHS]
_MONTH_PATTERN = r"(?P<m>{})\.?".format(
    "|".join([*MONTHS, "Sept", *_MONTH_ABBREVIATIONS])
)
_DAY_PATTERN = r"(?P<d>\d\d?)(?P<ordinal>st|nd|rd|th)?"
# Supported date formats. Each has named groups for the day, month and year.
AMBIGUOUS_DATE_PATTERNS = (
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
    r"(?<!\d-)(?P<m>\d\d?)-(?P<d>\d\d?)-(?P<y>\d{4})(?!-\d)",
)
DATE_PATTERNS = (
    r"(?<!\d-)(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)(?!-\d)",
    r"(?P<y>\d{4})/(?P<m>\d\d?)/(?P<d>\d\d?)",
    r"(?P<d>\d\d?)\.(?P<m>\d\d?)\.(?P<y>\d{4})",
    *AMBIGUOUS_DATE_PATTERNS,
    rf"{_DAY_PATTERN}(?: of |[ -]){_MONTH_PATTERN}[ -](?P<y>\d{{4}})",
    rf"{_MONTH_PATTERN} {_DAY_PATTERN},? (?P<y>\d{{4}})",
)

# The country code determines the IBAN length, so a match does not consume a following word or number.
_IBAN_PATTERNS = [
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
]
# Matches what precedes a secret: the name it is assigned to, or an issuer-specific prefix.
_SECRET_PREFIX_PATTERN = (
    r"(?:[A-Za-z0-9]{1,20}_){0,3}"
    r"(?i:(?:access|auth)?token|(?:client)?secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)"
    r"""["']? {0,3}[=:] {0,3}["']?|Bearer |A[KS]IA(?=[A-Z0-9]{16}\b)|gh[oprsu]_|[sr]k_(?:live|test)_|xox[abps]-"""
)
_ALPHANUMERIC_CHARS = "A-Za-z0-9À-ɏΆ-ώЁ-ӿ"
# Candidate patterns by PII type. If two match at the same position, the first takes precedence.
PII_PATTERNS = {
    "email": (
        rf"(?:(?<![.%+-])[{_ALPHANUMERIC_CHARS}_.%+-]{{1,64}}|[一-龥]{{1,8}})"
        rf"@(?:[{_ALPHANUMERIC_CHARS}一-龥-]{{1,63}}\.){{1,9}}(?:[A-Za-z]{{2,24}}|[а-я]{{2,8}}|[一-龥]{{2}})"
    ),
    "secret": rf"(?:{_SECRET_PREFIX_PATTERN})[\w+/-](?:[\w+/!#$%&*-]|[.@]\w){{6,250}}[\w+/-](?!\()",
    "iban": "|".join(
        [
            *_IBAN_PATTERNS,
            r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        ]
    ),
    "card": r"(?=2[2-7]|[3-6])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    "ssn": r"\d{3}-\d{2}-\d{4}|(?<!\d )\d{3} \d{2} \d{4}(?! \d)",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?<!\d )\d{3} \d{3}[ -]\d{4}(?! \d)|\+[2-9]\d(?:\d? ?\(0\))?(?:[ .-]?\d){6,12}"
    ),
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}|[23][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?<![^:]:)",
    "date": re.sub(r"\?P<\w+>", "?:", "|".join(DATE_PATTERNS)),
}
# These types can appear in hyphenated ranges. For other types, a hyphen makes the value part of a longer number.
_RANGE_PII_TYPES = ("ip", "date")
PII_CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?<!\d\.)(?:{})(?!\.\d)(?=T\d\d:|\W|$)".format(
        "|".join(
            (
                f"(?P<{pii_type}>{pattern})"
                if pii_type in _RANGE_PII_TYPES
                else rf"(?<!\d-)(?P<{pii_type}>{pattern})(?!-\d)"
            )
            for pii_type, pattern in PII_PATTERNS.items()
        )
    ),
    re.ASCII,
)
# Prefilter: every candidate contains one of these characters within this distance of its start and end.
_CLUES, _REACH = re.compile(r"[0-9@=]"), 700

# Maps (number, range size, format name) to another number in the same range.
Permutation = Callable[[int, int, str], int]


def feistel(
    number: int, size: int, tweak: str, *, key: bytes, reverse: bool = False
) -> int:
    """Apply a keyed permutation of ``range(size)``, or its inverse. Each ``tweak`` selects a different permutation.

    The network operates on the smallest perfect-square domain that covers the range, and is reapplied until the
    result is in range (cycle walking; Black and Rogaway, 2002).
    """
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_no: int, half: int) -> int:
        digest = hashlib.blake2b(
            f"{tweak}/{size}/{round_no}/{half}".encode(), key=key
        ).digest()
        # Extend the digest, since half of a long secret can have more bits than a single digest.
        return int.from_bytes(
            digest
            + hashlib.shake_256(digest).digest(max(modulus.bit_length() // 8 - 48, 0))
        )

    while True:
        left, right = divmod(number, modulus)
        if reverse:
            for round_no in reversed(range(FEISTEL_ROUNDS)):
                left, right = (right - round_function(round_no, left)) % modulus, left
        else:
            for round_no in range(FEISTEL_ROUNDS):
                left, right = right, (left + round_function(round_no, right)) % modulus
        number = left * modulus + right
        if number < size:
            return number


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(template: str, digits: str) -> str:
    digit_iter = iter(digits)
    return re.sub(r"\d", lambda _: next(digit_iter), template)


def _permute_digits(digits: str, permute: Permutation, tweak: str) -> str:
    return str(permute(int(digits), 10 ** len(digits), tweak)).zfill(len(digits))


def _permute_characters(value: str, permute: Permutation, tweak: str) -> str:
    """Permute a value, preserving each position's alphabet and case. Characters outside ``ALPHABETS`` are unchanged."""
    normalised = [
        char.lower() if char.lower().upper() == char else char for char in value
    ]
    alphabets = [
        next((charset for charset in ALPHABETS if char in charset), char)
        for char in normalised
    ]
    number = 0
    for char, alphabet in zip(normalised, alphabets):
        number = number * len(alphabet) + alphabet.index(char)
    number = permute(number, math.prod(map(len, alphabets)), tweak)
    chars = []
    for char, alphabet in zip(reversed(value), reversed(alphabets)):
        number, index = divmod(number, len(alphabet))
        chars.append(alphabet[index].upper() if char.isupper() else alphabet[index])
    return "".join(reversed(chars))


def luhn_check_digit(digits: str) -> str:
    """Return the Luhn check digit to append to a partial card number."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[::-2])
    return str(-(doubled_sum + sum(map(int, digits[-2::-2]))) % 10)


def _pseudonymise_card(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a card number, preserving the industry digit and, after a 2, the next (only 22 to 27 are cards)."""
    digits = _extract_digits(value)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    prefix = digits[: 2 if digits[0] == "2" else 1]
    number = prefix + _permute_digits(
        digits[len(prefix) : -1], permute, f"card {prefix}"
    )
    return _replace_digits(value, number + luhn_check_digit(number))


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(char, 36)) for char in f"{account}{country}00".replace(" ", ""))
    )
    return f"{98 - number % 97:02d}"


def _pseudonymise_iban(value: str, permute: Permutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_characters(account, permute, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _pseudonymise_ssn(value: str, permute: Permutation) -> str | None:
    def is_valid_ssn(digits: str) -> bool:
        return (
            "000" < digits[:3] < "900"
            and digits[:3] != "666"
            and digits[3:5] != "00"
            and digits[5:] != "0000"
        )

    if not is_valid_ssn(digits := _extract_digits(value)):
        return None
    while not is_valid_ssn(digits := _permute_digits(digits, permute, "ssn")):
        pass
    return _replace_digits(value, digits)


def _pseudonymise_phone(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a phone number, preserving the country code.

    An area code below 200 is accepted only after + or in parentheses, and maps to another code below 200.
    """
    if (trunk_pos := value.find("(0)")) > 0:
        pseudonym = _pseudonymise_phone(value.replace("(0)", ""), permute)
        return f"{pseudonym[:trunk_pos]}(0){pseudonym[trunk_pos:]}"
    digits = _extract_digits(value)
    if value[0] == "+" and digits[0] != "1":
        return _replace_digits(
            value,
            digits[:2] + _permute_digits(digits[2:], permute, f"phone {digits[:2]}"),
        )
    min_assigned = 2 * 10**9
    national = int(digits[-10:])
    if national < min_assigned and value[0] not in "+(":
        return None
    low, high = (0, min_assigned) if national < min_assigned else (min_assigned, 10**10)
    return _replace_digits(
        value,
        f"{digits[:-10]}{low + permute(national - low, high - low, 'phone 1'):010d}",
    )


def _pseudonymise_ip(value: str, permute: Permutation) -> str | None:
    """Pseudonymise an IP address. IPv6 addresses stay in the global unicast range and use compressed notation."""
    try:
        address = ipaddress.ip_address(value)
    except ValueError:
        return None
    network = ipaddress.ip_network("0.0.0.0/0" if address.version == 4 else "2000::/3")
    return str(
        network[permute(int(address) - int(network[0]), network.num_addresses, "ip")]
    )


def _pseudonymise_date(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a date, preserving its format.

    Ambiguous dates such as 1/2/2000 and 1-2-2000 are parsed month-first. If the first field exceeds 12,
    the date is parsed day-first and maps to another date whose day exceeds 12.
    """
    match = next(
        filter(None, (re.fullmatch(pattern, value) for pattern in DATE_PATTERNS))
    )
    is_day_first = match.re.pattern in AMBIGUOUS_DATE_PATTERNS and int(match["m"]) > 12
    day_group, month_group, min_day = ("m", "d", 13) if is_day_first else ("d", "m", 1)
    has_month_name = match[month_group].isalpha()
    month = (
        _MONTH_ABBREVIATIONS.index(match[month_group][:3]) + 1
        if has_month_name
        else int(match[month_group])
    )
    try:
        date = datetime.date(int(match["y"]), month, int(match[day_group]))
    except ValueError:
        return None
    if not FIRST_DAY <= date <= LAST_DAY:
        return None
    while True:
        date = FIRST_DAY + datetime.timedelta(
            permute((date - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
        )
        if date.day >= min_day:
            break

    is_padded = (
        match[day_group][0] == "0"
        if has_month_name
        else len(match[day_group] + match[month_group]) == 4
    )
    width = 2 if is_padded else 1
    month_names = MONTHS if match[month_group] in MONTHS else _MONTH_ABBREVIATIONS
    replacements = {
        "y": str(date.year),
        month_group: (
            month_names[date.month - 1]
            if has_month_name
            else str(date.month).zfill(width)
        ),
        day_group: str(date.day).zfill(width),
        "ordinal": {
            1: "st",
            2: "nd",
            3: "rd",
            21: "st",
            22: "nd",
            23: "rd",
            31: "st",
        }.get(date.day, "th"),
    }
    for name in sorted(
        filter(match.group, match.groupdict()), key=match.start, reverse=True
    ):
        value = (
            value[: match.start(name)] + replacements[name] + value[match.end(name) :]
        )
    return value


def _pseudonymise_email(value: str, permute: Permutation) -> str:
    """Pseudonymise the local part of an email address, preserving the domain."""
    local_part, domain = value.split("@")
    return f"{_permute_characters(local_part, permute, f'email {domain.lower()}')}@{domain}"


def _pseudonymise_secret(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a secret that mixes letters and digits or is assigned in quotes, preserving its name or prefix."""
    prefix = re.match(_SECRET_PREFIX_PATTERN, value)[0]
    secret = value.removeprefix(prefix)
    if not (_extract_digits(secret) and any(map(str.isalpha, secret))) and not (
        "=" in prefix and prefix[-1] in "\"'"
    ):
        return None
    return prefix + _permute_characters(secret, permute, "secret")


PSEUDONYMISERS = {
    "email": _pseudonymise_email,
    "secret": _pseudonymise_secret,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "phone": _pseudonymise_phone,
    "ip": _pseudonymise_ip,
    "date": _pseudonymise_date,
}


def _replace_pii(text: str, permute: Permutation) -> tuple[str, Counter]:
    """Return the pseudonymised text and replacement counts by PII type. Only text near digits, @ and = is scanned."""
    parts = []
    counts = Counter()
    copy_pos = 0
    search_pos = 0
    while anchor := _CLUES.search(text, search_pos):
        match = PII_CANDIDATE_PATTERN.search(
            text,
            max(search_pos, anchor.start() - _REACH, copy_pos),
            anchor.start() + 2 * _REACH,
        )
        if match is None or match.start() > anchor.start() + _REACH:
            search_pos = anchor.start() + _REACH
            continue
        # A candidate that fails validation may overlap one that passes.
        search_pos = match.start() + 1
        if (
            pseudonym := PSEUDONYMISERS[match.lastgroup](match[0], permute)
        ) is not None:
            parts += [text[copy_pos : match.start()], pseudonym]
            counts[match.lastgroup] += 1
            search_pos = copy_pos = match.end()
    return "".join([*parts, text[copy_pos:]]), counts


def pseudonymise(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Replace the PII in ``text`` and add ``pii_counts``, a map from each detected PII type to its count.

    Supported types are email addresses, passwords and access keys, IBANs, card, social security and phone numbers, IP
    addresses, and dates from 1900 to 2099. Candidates that fail validation are left unchanged.
    With ``reverse``, the same key restores the original values. Their formatting is restored only as far as
    it can be inferred from the pseudonym: "May" could be abbreviated or not, and "12/25" zero-padded or not.
    A card number inside a longer run of digit groups may not be detected again.

    Null text stays null, and long texts are not truncated. Rows are processed independently, so duplicates stay
    identical. An existing ``pii_counts`` is overwritten, other columns are preserved, and empty input returns no rows.
    """
    if not key:
        raise ValueError("the key is empty")
    permute = partial(
        feistel, key=hashlib.sha256(key.encode()).digest(), reverse=reverse
    )
    result_type = pa.struct(
        {"text": pa.string(), "counts": pa.map_(pa.string(), pa.int64())}
    )

    @arrow_udf("text string, counts map<string, bigint>")
    def replace_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                (None, {}) if text is None else _replace_pii(text, permute)
                for text in texts.to_pylist()
            ]
            yield pa.array(
                [
                    {"text": text, "counts": sorted(counts.items())}
                    for text, counts in results
                ],
                result_type,
            )

    # Prefilter in the JVM so that texts without a digit, @ or = are never sent to Python.
    replaced = replace_pii_udf(
        when(col("text").rlike(_CLUES.pattern), make_valid_utf8("text"))
    )
    return docs.withColumn("pii_counts", replaced).withColumns(
        {
            "text": coalesce("pii_counts.text", "text"),
            "pii_counts": col("pii_counts.counts"),
        }
    )


@cache
def _generate_ephemeral_key() -> str:
    return secrets.token_hex(32)


def get_session_key(spark: SparkSession, *, required: bool) -> str:
    """Return the pseudonymisation key from the session config, falling back to the environment.

    If no key is set, raise an error when ``required`` is true. Otherwise warn and return a random key that lasts
    only for this process, so the pseudonyms are secure but cannot be reversed later or matched across runs.
    """
    if key := spark.conf.get(SECRET_CONFIG_KEY, None) or os.environ.get(SECRET_ENV_VAR):
        return key
    if required:
        raise ValueError(
            f"set {SECRET_CONFIG_KEY} or {SECRET_ENV_VAR} to the secret for the pseudonyms"
        )
    warnings.warn(
        f"{SECRET_CONFIG_KEY} is not set, so these pseudonyms hold for this run only",
        stacklevel=2,
    )
    return _generate_ephemeral_key()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymised text and replacement counts for each document in ``data_dir``."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    total = aggregate(
        map_values("pii_counts"), lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return pseudonymise(docs, get_session_key(spark, required=True)).select(
        "doc_id",
        "text",
        total.alias("n_replaced"),
        *[
            zeroifnull(try_element_at("pii_counts", lit(pii_type))).alias(
                f"n_{pii_type}"
            )
            for pii_type in PII_PATTERNS
        ],
    )
