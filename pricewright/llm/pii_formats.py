"""PII formats: how each type is detected, validated, encoded as digits and decoded back to text."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.llm.expressions import let, interleave_text


@dataclass(frozen=True)
class PiiFormat:
    """A one-to-one mixed-radix encoding of the values that match ``pattern`` and pass ``valid``.

    ``write(value, digits)`` decodes ``digits`` to a valid value with the same formatting as ``value``.
    Formats with the same ``kind`` share pseudonyms.
    """

    kind: str
    pattern: str
    digits: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d+"), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave_text(F.split(value, r"\d"), digits.cast("array<string>"))


def _decimal_format(
    kind: str, pattern: str, extract_payload: Callable[[Column], Column], **others
) -> PiiFormat:
    """Build a base-10 format in which any combination of payload digits produces a valid value."""
    return PiiFormat(
        kind,
        pattern,
        extract_payload,
        lambda value: F.array_repeat(F.lit(10), F.size(extract_payload(value))),
        **others,
    )


def _luhn_residue(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, idx: F.when(idx % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _card_format(kind: str, pattern: str, checks: bool) -> PiiFormat:
    """Build a card format whose check digit preserves the original's Luhn residue, and therefore its validity."""

    def extract_payload(value: Column) -> Column:
        return _extract_digits(F.left(value, F.length(value) - 1))

    def write(value: Column, digits: Column) -> Column:
        check_digit = F.pmod(
            _luhn_residue(_extract_digits(value))
            - _luhn_residue(F.array_append(digits, 0)),
            F.lit(10),
        )
        return _replace_digits(value, F.array_append(digits, check_digit))

    def is_valid(value: Column) -> Column:
        return (_luhn_residue(_extract_digits(value)) == 0) == checks

    return _decimal_format(kind, pattern, extract_payload, write=write, valid=is_valid)


def _phone_format(pattern: str, kept: Callable[[Column], Column]) -> PiiFormat:
    """Build a phone format. ``kept`` maps the digit count to the length of the country code prefix to preserve."""

    def extract_subscriber_digits(value: Column) -> Column:
        return let(
            _extract_digits(value),
            lambda digits: F.slice(digits, kept(F.size(digits)) + 1, F.size(digits)),
        )

    def write(value: Column, digits: Column) -> Column:
        country_prefix = let(
            _extract_digits(value),
            lambda original: F.slice(original, 1, kept(F.size(original))),
        )
        return _replace_digits(value, F.concat(country_prefix, digits))

    return _decimal_format("phone", pattern, extract_subscriber_digits, write=write)


def _iban_format() -> PiiFormat:
    """Build an IBAN format in which the account digits are permuted and the two check digits recomputed."""

    def update_mod97(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def build_iban(value: Column, account: Column) -> Column:
        country_code = F.left(value, F.lit(2))
        chars = F.regexp_extract_all(
            F.concat(account, country_code, F.lit("00")), F.lit(r"\w"), 0
        )
        return F.format_string(
            "%s%02d%s",
            country_code,
            98 - F.aggregate(chars, F.lit(0), update_mod97),
            account,
        )

    def extract_account(value: Column) -> Column:
        return F.substr(value, F.lit(5))

    grouped_pattern = r" [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?"
    return _decimal_format(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|{grouped_pattern})",
        lambda value: _extract_digits(extract_account(value)),
        write=lambda value, digits: build_iban(
            value, _replace_digits(extract_account(value), digits)
        ),
        valid=lambda value: build_iban(value, extract_account(value)) == value,
    )


def _ssn_format() -> PiiFormat:
    """Build an SSN format. All parts must be non-zero, and the area number must be below 900 and not 666."""

    def to_ranks(parts: Column) -> Column:
        return F.array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )

    def write(_: Column, ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: let(_numbers(value), to_ranks),
        lambda _: F.lit([898, 99, 9999]),
        write,
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    )


def _ip_address_format() -> PiiFormat:
    return PiiFormat(
        "ip",
        r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}",
        _numbers,
        lambda _: F.lit([256] * 4),
        lambda _, octets: F.array_join(octets.cast("array<string>"), "."),
        lambda value: F.array_max(_numbers(value)) < 256,
    )


def _email_format() -> PiiFormat:
    """Build an email format. Local-part characters keep their alphabet and case; unsupported ones are unchanged."""
    ranges = ["09", "az", "AZ", "àþ", "ÀÞ", "αω", "ΑΩ", "ая", "АЯ"]
    alphabets = [
        "".join(filter(str.isalnum, map(chr, range(ord(low), ord(high) + 1))))
        for low, high in ranges
    ]

    def get_alphabet(char: Column) -> Column:
        return F.coalesce(
            F.get(
                F.filter(F.lit(alphabets), lambda alphabet: alphabet.contains(char)), 0
            ),
            char,
        )

    def split_local_part(value: Column) -> Column:
        return F.split(F.substring_index(value, "@", 1), "")

    def write(value: Column, digits: Column) -> Column:
        local_part = F.zip_with(
            split_local_part(value),
            digits,
            lambda char, digit: F.substring(get_alphabet(char), digit + 1, 1),
        )
        return F.concat_ws(
            "@", F.array_join(local_part, ""), F.substring_index(value, "@", -1)
        )

    return PiiFormat(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        lambda value: F.transform(
            split_local_part(value), lambda char: F.instr(get_alphabet(char), char) - 1
        ),
        lambda value: F.transform(
            split_local_part(value), lambda char: F.length(get_alphabet(char))
        ),
        write,
    )


def calendar_date(layout: str) -> PiiFormat:
    """Build a format for valid dates from 1900 to mid-2099. ``layout`` supports yyyy, MMMM, MM, dd and d."""
    min_date, radix = date(1900, 1, 1), 270
    months = "January|February|March|April|May|June|July|August|September|October|November|December"
    field_patterns = {
        "yyyy": r"\d{4}",
        "MMMM": f"(?:{months})",
        "MM": r"\d\d",
        "dd": r"\d\d",
        "d": r"[1-9]\d?",
    }

    def to_day_offset(value: Column) -> Column:
        return F.datediff(F.try_to_date(value, layout), F.lit(min_date))

    return PiiFormat(
        "date",
        re.sub(
            "|".join(field_patterns),
            lambda match: field_patterns[match[0]],
            re.escape(layout),
        ),
        lambda value: let(
            to_day_offset(value),
            lambda offset: F.array((offset / radix).cast("int"), offset % radix),
        ),
        lambda _: F.lit([radix, radix]),
        lambda _, digits: F.date_format(
            F.date_add(F.lit(min_date), digits[0] * radix + digits[1]), layout
        ),
        lambda value: to_day_offset(value).between(0, radix * radix - 1),
    )


_SIXTEEN_DIGITS = r"\d{4}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})"
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1(?: ?\d){10}"
)

MISTYPED_CARD = _card_format("mistyped_card", _SIXTEEN_DIGITS, checks=False)
"""Matches 16-digit numbers that fail the Luhn check. Add it to ``FORMATS`` to cover mistyped card numbers."""

# Order matters: each value uses the first format for which it is valid.
FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(
        "card",
        rf"\d{{14,19}}|{_SIXTEEN_DIGITS}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}",
        checks=True,
    ),
    _phone_format(_NORTH_AMERICAN_PHONE, kept=lambda num_digits: num_digits - 10),
    _phone_format(
        r"\+\d(?:[ -]?(?:\(\d\)?|\d\)?)){6,13}[ -]?\d", kept=lambda _: F.lit(3)
    ),
    _ssn_format(),
    _ip_address_format(),
    *map(
        calendar_date,
        ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "MMMM d, yyyy", "d MMMM yyyy"],
    ),
)
