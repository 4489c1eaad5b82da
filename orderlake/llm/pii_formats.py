"""Detection patterns, validation and format-preserving permutation for each kind of PII.

Each function takes a match of its pattern and returns the pseudonym, or None if the match isn't a
valid value. Values are normalised before permuting, so all formats of one value stay linkable.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import batched
from string import ascii_lowercase, digits

from orderlake.llm.feistel import Permutation

MONTHS = """
    January February March April May June July August September October November December
""".split()
MONTH_NUMBERS = {name[:end]: n for n, name in enumerate(MONTHS, 1) for end in (None, 3)}
# German, French and Spanish date formats, mapped to their month names.
FOREIGN_DATES = {
    "{day}. {month} {year}": "Januar Februar März April Mai Juni Juli August September Oktober"
    " November Dezember",
    "{day} {month} {year}": "janvier février mars avril mai juin juillet août septembre octobre"
    " novembre décembre",
    "{day} de {month} de {year}": "enero febrero marzo abril mayo junio julio agosto septiembre"
    " octubre noviembre diciembre",
}
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

# Valid area, group and serial numbers of a US social security number.
SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Country codes by IBAN length. The length separates an IBAN from the words after it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}
# Valid IPv4 octet values by digit count.
OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Each character of a secret keeps its character class, so hexadecimal stays hexadecimal.
SECRET_CLASSES = (
    digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)

# Longer strings are permuted in chunks of this many characters.
PIECE_CHARS = 64


def card(text: str, permute: Permutation) -> str | None:
    """Permute a Luhn-valid card number, preserving the two-digit network prefix."""
    number = _extract_digits(text)
    if number[-1] != _luhn_digit(number[:-1]):
        return None
    payload = number[:2] + _permute_within_classes(
        f"card {number[:2]}", number[2:-1], [digits], permute
    )
    return _replace_digits(text, payload + _luhn_digit(payload))


def iban(text: str, permute: Permutation) -> str | None:
    """Permute an IBAN that passes the mod-97 check, preserving its country code and letters."""
    compact = text.replace(" ", "")
    country = compact[:2]
    checksum = compact[2:4]
    account = compact[4:]
    if (
        len(account) < 11
        or account.isalpha()
        or checksum != _iban_check_digits(country, account)
    ):
        return None
    account = _permute_within_classes(f"iban {country}", account, [digits], permute)
    return _replace_digits(
        text, _iban_check_digits(country, account) + _extract_digits(account)
    )


def ssn(text: str, permute: Permutation) -> str | None:
    """Permute a US social security number within the ranges that can be issued."""
    number = _extract_digits(text)
    parts = [int(number[:3]), int(number[3:5]), int(number[5:])]
    if not all(part in domain for part, domain in zip(parts, SSN_PARTS)):
        return None
    return _replace_digits(
        text, "{:03}{:02}{:04}".format(*permute.fields("ssn", parts, SSN_PARTS))
    )


def phone(text: str, permute: Permutation) -> str:
    """Permute a national or international phone number, preserving its trunk zero or country code.

    The remaining digits are permuted identically in both formats. Only the first two digits of a
    longer country code are preserved.
    """
    number = _extract_digits(text)
    if text.startswith("+") and (number[0] != "1" or len(number) != 11):
        prefix_len = 3 if number[2] == "0" else 2
    else:
        prefix_len = 1 if number[0] == "0" else max(len(number) - 10, 0)
    first, *others = rest = number[prefix_len:]
    # A leading zero would be parsed as a prefix, so never introduce or remove one.
    domains = ["0" if first == "0" else digits[1:], *(digits for _ in others)]
    return _replace_digits(
        text, number[:prefix_len] + "".join(permute.fields("phone", rest, domains))
    )


def ip_address(text: str, permute: Permutation) -> str | None:
    """Permute an IPv4 address, preserving each octet's digit count."""
    parts = text.split(".")
    octets = list(map(int, parts))
    domains = [OCTETS[len(part)] for part in parts]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, permute.fields("ip", octets, domains)))


def hexadecimal_address(text: str, permute: Permutation) -> str | None:
    """Permute an IPv6 or MAC address, unless it has too few digits to identify a host.

    Zeros stay in place, so compressed forms that omit them stay linkable.
    """
    significant = re.sub("[^1-9a-fA-F]", "", text)
    if len(significant) < 4 or not _extract_digits(text):
        return None
    permuted = _permute_within_classes(
        "address", significant.lower(), [digits[1:], "abcdef"], permute
    )
    cased = (
        new.upper() if old.isupper() else new for old, new in zip(significant, permuted)
    )
    return _replace_matches("[1-9a-fA-F]", text, cased)


def calendar_day(text: str, permute: Permutation) -> str | None:
    """Permute a valid date from 1900 to 2099, preserving the digit counts of its month and day.

    Dotted dates are parsed day-first. Other numeric dates are parsed month-first, unless the first
    field can't be a month.
    """
    parts = re.findall(_DATE_PART, text)
    numbers = [MONTH_NUMBERS.get(part) or int(_extract_digits(part)) for part in parts]
    is_dotted = "." in text and parts[0].isdigit()
    day_first = is_dotted or parts[1] in MONTH_NUMBERS or numbers[0] > 12
    order = ["day", "month", "year"] if day_first else ["month", "day", "year"]
    order = ["year", "month", "day"] if len(parts[2]) < 4 else order
    permuted = _permute_date(permute, **dict(zip(order, numbers)))
    if permuted is None:
        return None
    formatted = (
        _format_date_part(part, getattr(permuted, name))
        for part, name in zip(parts, order)
    )
    return _replace_matches(_DATE_PART, text, formatted)


def foreign_day(text: str, permute: Permutation) -> str | None:
    """Permute a date in a ``FOREIGN_DATES`` format, to the same date as in any other format."""
    day, month_name, year = re.findall(r"\d+|\w{3,}", text)
    template = _replace_matches(r"\d+|\w{3,}", text, ["{day}", "{month}", "{year}"])
    months = FOREIGN_DATES[template].split()
    permuted = _permute_date(
        permute, year=int(year), month=months.index(month_name) + 1, day=int(day)
    )
    if permuted is None:
        return None
    day = _format_date_part(day, permuted.day)
    month_name = months[permuted.month - 1]
    return template.format(day=day, month=month_name, year=permuted.year)


def _permute_date(permute: Permutation, **parts: int) -> date | None:
    try:
        original = date(**parts)
    except ValueError:
        return None
    if not FIRST_DAY <= original.toordinal() <= LAST_DAY:
        return None

    def get_format_class(value: date) -> tuple[bool, ...]:
        # "May" doesn't show whether names are abbreviated, so no other month can be mapped to it.
        return value.month > 9, value.month == 5, value.day > 9, value.day > 12

    def permute_once(value: date) -> date:
        offset = permute.number(
            "date", value.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1
        )
        return date.fromordinal(FIRST_DAY + offset)

    permuted = permute_once(original)
    while get_format_class(permuted) != get_format_class(original):
        permuted = permute_once(permuted)
    return permuted


def email(text: str, permute: Permutation) -> str:
    """Permute an email address case-insensitively. The TLD is kept and equal domains stay equal."""
    lower = text.encode().lower().decode()
    local_part, domain = lower.split("@")
    domain_prefix, _, tld = domain.rpartition(".")
    classes = [digits, ascii_lowercase]
    local_part = _permute_within_classes("mailbox", local_part, classes, permute)
    permuted = f"{local_part}@{_permute_within_classes('domain', domain_prefix, classes, permute)}.{tld}"
    return "".join(
        new if old == low else new.upper()
        for old, low, new in zip(text, lower, permuted)
    )


def secret(text: str, permute: Permutation) -> str | None:
    """Permute an access token or password, unless it could be an ordinary word."""
    if len(text) < 16 and not _extract_digits(text):
        return None
    return _permute_within_classes("secret", text, SECRET_CLASSES, permute)


# A number can't start or end inside a word, or inside a longer dotted number.
_START = r"(?<![0-9A-Za-z_])(?<![0-9]\.)"
_END = r"(?![0-9A-Za-z_]|\.[0-9])"
_MONTH = rf"(?:{'|'.join(MONTHS)}|(?:{'|'.join(name[:3] for name in MONTHS)})\.?)"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE_PART = r"[0-9A-Z]\w*"
_BYTE = "[0-9A-Fa-f]{2}"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_IBAN_OF_KNOWN_LENGTH = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)
# With five digit groups, skip the first if it is a year or has no major card network's prefix.
_NOT_BEFORE_A_CARD = r"(?!(?:[01789]\d|20)\d\d(?:[ -]\d{4}){4})"
_SECRET_LEAD = (
    r"""(?i:token|secret|password|passwd|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""
    r"|\b(?:AKIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk_live_|xox[abp]-"
    r"|(?:Bearer |sk-)(?=[A-Za-z0-9_+/.-]{20}))"
)
_SECRET_PART = "[A-Za-z0-9_+/-]{8,}+"
# Bare digits are ambiguous, so they only match after a label such as "SSN" or "phone".
_LABELLED = (
    r"(?i:ssn|social security (?:number|no\.?)):? ?#?(?a:(?P<ssn__labelled>\d{3} ?\d\d ?\d{4}))"
    r"|(?i:(?:t[eé]l[eé])?phone|t[eé]l|tel[eé]fono?|fax|mobile)\.? ?:? ?"
    r"(?a:(?P<phone__labelled>\d{7,12}|\d{3}-\d{4}|\d{3} \d{3} \d{3}|\d{3}(?: \d\d){3}))"
)
_NATIONAL_PHONE = (
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4})"
    r"|(?:0[1-9]\d{1,3}[ /-]|\(0[1-9]\d{0,3}\) ?)(?:\d{6,8}|\d{3,4} \d{4}(?![ -]\d{4}))"
)
_NUMBERS = {
    "iban": rf"(?=[A-Z][A-Z]\d\d)(?:{_IBAN_OF_KNOWN_LENGTH}"
    r"|\w{4}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?))",
    "card": r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    rf"|{_NOT_BEFORE_A_CARD}\d{{4}}(?:[ -]\d{{4}}){{3}}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip_address": r"\d{1,3}(?:\.\d{1,3}){3}",
    "ipv6_address": rf"{_HEXTET}:(?=:?{_HEXTET}::?{_HEXTET})"
    rf"(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{0,5}}:(?:{_HEXTET}:){{0,5}}){_HEXTET}",
    "mac_address": rf"{_BYTE}(?:(?::{_BYTE}){{5}}|(?:-{_BYTE}){{5}})",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ ()-]{0,2}\d){7,14}|\+\d{1,3}(?:\.\d{1,4}){4,6}",
}
_DATE = (
    r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}|\d\d?\.\d\d?\.\d{4}"
    rf"|{_MONTH} {_DAY},? \d{{4}}|{_DAY} (?:of )?{_MONTH},? \d{{4}}|\d\d?-{_MONTH}-\d{{4}}"
)
_FOREIGN_DATE = "|".join(
    template.replace(".", r"\.").format(
        day=r"\d\d?", month=f"(?:{months.replace(' ', '|')})", year=r"\d{4}"
    )
    for template, months in FOREIGN_DATES.items()
)

# Each group is named after the kind of PII it captures, with an optional format variant after "__".
PATTERN = re.compile(
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,})"
    rf"|(?:{_SECRET_LEAD})(?P<secret>{_SECRET_PART}(?:\.{_SECRET_PART})*+)(?!@)"
    rf"|{_START}(?a:{'|'.join(f'(?P<{kind}>{regex})' for kind, regex in _NUMBERS.items())}){_END}"
    rf"|{_START}(?a:(?P<date>{_DATE}))(?:(?=T[0-9])|{_END})"
    rf"|{_START}(?:{_LABELLED}|(?a:(?P<date__foreign>{_FOREIGN_DATE})"
    rf"|(?P<phone__national>{_NATIONAL_PHONE}))){_END}"
)
# Every match contains one of these and fits on one line, so most text can skip the full pattern.
PREFILTER_PATTERN = re.compile("[0-9@:=_]|AKIA|AIza|eyJ|glpat-|xox|Bearer|sk-")
PERMUTERS_BY_KIND: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": email,
    "secret": secret,
    "iban": iban,
    "card": card,
    "ssn": ssn,
    "ssn__labelled": ssn,
    "ip_address": ip_address,
    "ipv6_address": hexadecimal_address,
    "mac_address": hexadecimal_address,
    "phone": phone,
    "phone__labelled": phone,
    "phone__national": phone,
    "date": calendar_day,
    "date__foreign": foreign_day,
}


def _permute_within_classes(
    tweak: str, text: str, classes: Sequence[str], permute: Permutation
) -> str:
    """Permute ``text``, preserving the character class at each position."""
    char_to_class = {char: alphabet for alphabet in classes for char in alphabet}
    chunks = (
        permute.fields(
            f"{tweak} {i}", chunk, [char_to_class.get(char, char) for char in chunk]
        )
        for i, chunk in enumerate(batched(text, PIECE_CHARS))
    )
    return "".join(map("".join, chunks))


def _format_date_part(part: str, number: int) -> str:
    """Format ``number`` in the style of ``part``: a month name, ordinal or zero-padded number."""
    if part in MONTH_NUMBERS:
        return MONTHS[number - 1][: None if part in MONTHS else 3]
    suffix = "" if part.isdigit() else ORDINAL_SUFFIXES.get(number, "th")
    return f"{number:0{len(_extract_digits(part))}}{suffix}"


def _extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _replace_digits(text: str, new_digits: str) -> str:
    return _replace_matches("[0-9]", text, new_digits)


def _replace_matches(pattern: str, text: str, replacements: Iterable[str]) -> str:
    remaining = iter(replacements)
    return re.sub(pattern, lambda _: next(remaining), text)


def _luhn_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    numeric_iban = "".join(str(int(char, 36)) for char in f"{account}{country}00")
    return f"{98 - int(numeric_iban) % 97:02}"
