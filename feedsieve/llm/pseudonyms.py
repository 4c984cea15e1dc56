"""Keyed, format-preserving PII pseudonymization using only Spark SQL expressions.

A single regular expression finds candidates. Each is validated (check digits, value ranges or date
parsing) and then permuted by a Feistel network. Card numbers map to valid card numbers and dates to
valid dates. Equal values get the same pseudonym across documents and runs, distinct values remain
distinct, and no lookup table of original values is stored.

This is pseudonymization, not certified encryption: anyone with the key can reverse it, and each
value's format and frequency remain visible.
"""

import calendar
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_diff,
    date_format,
    flatten,
    floor,
    format_string,
    get,
    left,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from feedsieve.llm.feistel import (
    ACCENTED,
    ALPHANUMERIC,
    DIGITS,
    HEX_PRESERVING,
    interleave,
    let,
    permute,
    permute_characters,
)

# The 73,049 days from 1900 to 2099, factored into two radices.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)

_MONTH = "(?:" + "|".join(month.name.title() for month in calendar.Month) + ")"
_SHORT_MONTH = (
    "(?:" + "|".join(month.name[:3].title() for month in calendar.Month) + ")"
)
_MAILBOX = r"[A-Za-z0-9À-ɏ._%+-]"
_EMAIL = rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:[A-Za-z0-9À-ɏ-]++\.){{1,20}}[A-Za-z]{{2,}}"
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|(?i:gh[pousr]_|xox[abpr]-|sk_live_))"
_SECRET_LABEL = r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
_IBAN = (
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}"
    r"|(?: (?![A-Z]{2}\d\d )[A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![./:-]\d))"
)
_CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![ ./-]\d))?|\d{4}[ -]\d{6}[ -]\d{4,5}"
_HEXTET = r"(?::\p{XDigit}{1,4}+(?!\.\d))"
_IPV6 = rf"\p{{XDigit}}{{4}}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})"
_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"


@dataclass(frozen=True)
class PIIKind:
    """Detection and replacement rules for one kind of PII.

    ``pattern`` matches candidates within a line. ``replace`` takes a candidate and a key and
    returns the pseudonym, or null if the candidate is invalid. ``clue`` is a cheap prefilter regex
    that every valid value matches; lines that match no kind's prefilter are skipped.
    """

    name: str
    pattern: str
    replace: Callable[[Column, Column], Column]
    clue: str = r"\d"


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _permute_after_prefix(
    prefix: str, value: Column, key: Column, ranges: Sequence[str]
) -> Column:
    """Preserve the leading match of the ``prefix`` regex and permute the rest."""
    suffix = permute_characters(
        regexp_replace(value, f"^(?:{prefix})", ""), key, ranges
    )
    return concat(regexp_extract(value, f"^(?:{prefix})", 0), suffix)


def _append_luhn_digit(body: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = 2 * digit - when(digit > 4, 9).otherwise(0)
        return when(index % 2 == 0, doubled).otherwise(digit)

    terms = transform(reverse(_extract_digits(body)), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return concat(body, pmod(-total, 10).cast("string"))


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Pseudonymize the card number within a candidate match.

    In a match with five four-digit groups, the first or last group is unrelated, such as a year.
    """
    group_width = len("0000 ")
    has_five_groups = value.rlike(r"^(?:\d{4}[ -]){4}")
    starts = when(has_five_groups, lit([1, 1 + group_width])).otherwise(lit([1]))
    length = F.length(value) - when(has_five_groups, group_width).otherwise(0)

    def replace_at(start: Column) -> Column:
        pseudonym = let(
            substr(value, start, length),
            lambda card: _pseudonymize_card_number(card, key),
        )
        return overlay(value, pseudonym, start)

    return get(array_compact(transform(starts, replace_at)), 0)


def _pseudonymize_card_number(value: Column, key: Column) -> Column:
    """Permute a card number, keeping its leading industry digit and recomputing the check digit."""
    body = left(value, F.length(value) - 1)
    permuted = let(_permute_after_prefix(".", body, key, DIGITS), _append_luhn_digit)
    return when(_append_luhn_digit(body) == value, permuted)


def _add_iban_check_digits(country: Column, account: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    characters = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    check_digits = 98 - aggregate(characters, lit(0), mod97_step)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize the longest prefix of groups that forms a valid IBAN.

    The match may include a trailing word or number that looks like another group.
    """
    country = left(value, lit(2))

    def is_valid(iban: Column) -> Column:
        expected = _add_iban_check_digits(country, substr(iban, lit(5)))
        return iban.rlike(r"^(?: ?\w){15}") & (expected == iban)

    def replace_iban(iban: Column) -> Column:
        permuted = permute_characters(substr(iban, lit(5)), key, ALPHANUMERIC)
        pseudonym = let(
            permuted, lambda account: _add_iban_check_digits(country, account)
        )
        return when(iban.isNotNull(), overlay(value, pseudonym, 1))

    group_counts = sequence(size(split(value, " ")), lit(1))
    prefixes = transform(
        group_counts, lambda n: array_join(F.slice(split(value, " "), 1, n), " ")
    )
    return let(get(F.filter(prefixes, is_valid), 0), replace_iban)


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Permute an SSN within valid ranges: area 001-899 except 666, group 01+, serial 0001+."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return when(is_valid, let(permute(digits, lit([898, 99, 9999]), key), format_ssn))


def _pseudonymize_ipv4(value: Column, key: Column) -> Column:
    """Permute an IPv4 address, keeping each octet's digit count to preserve the text length."""
    parts = split(value, r"\.")
    octets = parts.cast("array<int>")
    offsets = transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    permuted = permute(
        zip_with(octets, offsets, lambda n, offset: n - offset), radices, key
    )
    new_octets = zip_with(
        permuted, offsets, lambda n, offset: (n + offset).cast("string")
    )
    padded = zip_with(
        new_octets, parts, lambda n, part: lpad(n, F.length(part), lit("0"))
    )
    return when(array_max(octets) <= 255, array_join(padded, "."))


def _pseudonymize_ipv6(value: Column, key: Column) -> Column:
    """Permute an IPv6 address, preserving the first group (the network type).

    Addresses with fewer than three groups are skipped because they are not identifying.
    """
    n_groups = regexp_count(value, lit("[^:]+"))
    is_valid = when(value.contains("::"), n_groups.between(3, 7)).otherwise(True)
    return when(
        is_valid & value.rlike(r"\d"),
        _permute_after_prefix("[^:]+", value, key, HEX_PRESERVING),
    )


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Permute a phone number, preserving the country code when it can be identified.

    Numbers starting with +0 are invalid because no country code starts with 0.
    """
    permuted = _permute_after_prefix(r"\+1|\+\d{1,3}(?!\d)|\+\d", value, key, DIGITS)
    return when(~value.startswith("+0"), permuted)


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Permute an email address, preserving the top-level domain."""
    tld = substring_index(value, ".", -1)
    prefix = left(value, F.length(value) - F.length(tld))
    return concat(permute_characters(prefix, key, ALPHANUMERIC + ACCENTED), tld)


def _pseudonymize_secret(value: Column, key: Column) -> Column:
    """Permute a secret, preserving its label and vendor prefix.

    A secret without a vendor prefix must contain a digit.
    """
    permuted = _permute_after_prefix(
        f"(?:{_SECRET_LABEL})?{_KEY_PREFIX}?", value, key, HEX_PRESERVING
    )
    return when(value.rlike(f"[0-9]|^(?:{_SECRET_LABEL})?{_KEY_PREFIX}"), permuted)


def _permute_date(day: Column, key: Column) -> Column:
    offset = date_diff(day, lit(_FIRST_DAY))
    radix = _DAY_RADICES[1]
    digits = array(floor(offset / radix), offset % radix)
    permuted = permute(digits, lit(list(_DAY_RADICES)), key)
    new_offset = let(permuted, lambda pair: (pair[0] * radix + pair[1]).cast("int"))
    return when(
        day.between(_FIRST_DAY, _LAST_DAY), date_add(lit(_FIRST_DAY), new_offset)
    )


def make_date_kind(pattern: str, *formats: str) -> PIIKind:
    """Build a ``PIIKind`` for dates from 1900 to 2099.

    Dates are parsed and formatted with the first matching Spark datetime format. A date maps to the
    same replacement date in every format. If a pattern allows both day-first and month-first order,
    two different dates can therefore produce the same string, just as real dates can.
    """

    def replace(value: Column, key: Column) -> Column:
        parsed_dates = {fmt: try_to_date(value, fmt) for fmt in formats}

        def format_date(new_date: Column) -> Column:
            matches = ((fmt, day.isNotNull()) for fmt, day in parsed_dates.items())
            return coalesce(
                *(
                    when(is_match, date_format(new_date, fmt))
                    for fmt, is_match in matches
                )
            )

        return let(
            let(coalesce(*parsed_dates.values()), lambda day: _permute_date(day, key)),
            format_date,
        )

    return PIIKind("date", pattern, replace)


PII_KINDS = (
    PIIKind("email", _EMAIL, _pseudonymize_email, clue="@"),
    PIIKind("secret", rf"{_SECRET_LABEL}[\w/+-]{{8,}}+", _pseudonymize_secret),
    PIIKind(
        "secret", rf"{_KEY_PREFIX}[\w-]{{16,}}+", _pseudonymize_secret, clue=_KEY_PREFIX
    ),
    PIIKind("iban", _IBAN, _pseudonymize_iban),
    PIIKind("card", _CARD, _pseudonymize_card),
    PIIKind(
        "ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ipv4
    ),
    PIIKind("ip_address", _IPV6, _pseudonymize_ipv6),
    PIIKind("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PIIKind("phone", _PHONE, _pseudonymize_phone),
    make_date_kind(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    make_date_kind(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    make_date_kind(r"\d\d/\d\d/\d{4}", "MM/dd/yyyy", "dd/MM/yyyy"),
    make_date_kind(r"\d\d?/\d\d?/\d{4}", "M/d/yyyy", "d/M/yyyy"),
    make_date_kind(r"\d\d-\d\d-\d{4}", "MM-dd-yyyy", "dd-MM-yyyy"),
    make_date_kind(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    make_date_kind(r"(?<!\d\.)\d\d?\.\d\d?\.\d{4}(?!\.\d)", "d.M.yyyy"),
    make_date_kind(rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    make_date_kind(rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    make_date_kind(rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "MMM d, yyyy"),
    make_date_kind(rf"\d\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[PIIKind] = PII_KINDS
) -> DataFrame:
    """Replace every valid PII value in ``text`` with a pseudonym, leaving the rest unchanged.

    The key appears in the query plan, so protect plans and event logs as you would the key.

    Candidates must not be adjacent to a letter or digit, and invalid ones are left unchanged. If
    two kinds match at the same position, the first listed takes precedence. Null and empty texts
    are preserved, duplicate rows get the same text, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("text", pseudonymize_column(col("text"), key, kinds)["text"])


def pseudonymize_column(
    text: Column, key: str, kinds: Sequence[PIIKind] = PII_KINDS
) -> Column:
    """Return a struct of the new ``text`` (see ``pseudonymize``) and the PII ``kinds`` replaced."""
    if not key:
        raise ValueError("pseudonyms need a key")
    text = text.cast("string")
    combined_pattern = "|".join(f"(?:{kind.pattern})" for kind in kinds)
    candidate_pattern = (
        rf"(?<![A-Za-z0-9])(?:{combined_pattern})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
    )

    def classify_candidate(value: Column) -> Column:
        def match_kind(kind: PIIKind) -> Column:
            pseudonym = kind.replace(value, lit(f"{key}|{kind.name}"))
            result = struct(lit(kind.name).alias("kind"), pseudonym.alias("pseudonym"))
            return when(value.rlike(f"^(?:{kind.pattern})$"), result)

        return struct(
            value.alias("value"), coalesce(*map(match_kind, kinds)).alias("found")
        )

    def apply_replacements(line: Column, matches: Column) -> Column:
        replacements = transform(
            matches, lambda x: coalesce(x.found.pseudonym, x.value)
        )
        valid_matches = F.filter(matches.found, lambda x: x.pseudonym.isNotNull())
        return _build_result_struct(
            interleave(split(line, candidate_pattern), replacements), valid_matches.kind
        )

    def pseudonymize_line(line: Column) -> Column:
        passes_prefilter = reduce(
            or_, map(line.rlike, sorted({kind.clue for kind in kinds}))
        )
        matches = transform(
            regexp_extract_all(line, lit(candidate_pattern), 0), classify_candidate
        )
        pseudonymized = let(
            matches, lambda bound_matches: apply_replacements(line, bound_matches)
        )
        return when(passes_prefilter, pseudonymized).otherwise(
            _build_result_struct(line, array())
        )

    def join_lines(lines: Column) -> Column:
        full_text = when(text.isNotNull(), array_join(lines.text, "\n"))
        return _build_result_struct(full_text, flatten(lines.kinds))

    return let(
        transform(split(coalesce(text, lit("")), "\n"), pseudonymize_line), join_lines
    )


def _build_result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.alias("kinds"))
