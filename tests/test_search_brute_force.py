"""Message transaction search against a plain-Python reading of the same rules."""

import calendar
import datetime as dt
import re
from itertools import groupby

import pytest

ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
YM = re.compile(r"([0-9]{4}-[0-9]{2})")
MONTHS = {name.lower(): n for names in (calendar.month_name, calendar.month_abbr) for n, name in enumerate(names) if n}


def safe_date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def parts_of(text):
    """Runs of digits, of letters, and single other characters."""
    kind = lambda c: "digit" if c in "0123456789" else "letter" if "a" <= c <= "z" else "other"
    runs = [(k, "".join(g)) for k, g in groupby(text, kind)]
    return [x for k, run in runs for x in (run if k == "other" else [run])]


def word_ends(parts, at):
    return at >= len(parts) or not (parts[at][0].isdigit() or parts[at][0] == "_")


def named_day(text):
    """(year or None, month, day) of the first day named in words, else None."""
    parts = [*parts_of(text)]
    for at, part in enumerate(parts):
        if not part[0] in "0123456789" or len(part) > 2:
            continue
        after = at + 1
        if after < len(parts) and parts[after] in ("st", "nd", "rd", "th"):
            after += 1
        if after < len(parts) and parts[after] in (" ", "-"):
            after += 1
        if after < len(parts) and parts[after] in MONTHS and word_ends(parts, after + 1):
            year = parts[after + 2][:4] if after + 2 < len(parts) and parts[after + 1] in (" ", "-") else ""
            return (year if len(year) == 4 and year.isdigit() else None), MONTHS[parts[after]], part
    return None


def named_month(text):
    parts = parts_of(text)
    for at, part in enumerate(parts):
        if part in MONTHS and word_ends(parts, at + 1) and (at == 0 or word_ends(parts, at - 1)):
            return MONTHS[part]
    return None


def test_named_days():
    cases = {
        "show 2025 march": None, "on 10th march": (None, 3, "10"), "3-may-2024 or 4 may": ("2024", 5, "3"),
        "top 5 in may": None, "12 marches": None, "10june": (None, 6, "10"), "110 march": None,
    }
    assert {text: named_day(text) for text in cases} == cases
