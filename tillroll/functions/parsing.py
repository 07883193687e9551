"""Strict text-to-type parsing with built-in expressions (no Python per row).

Each parser returns null when the text does not have the stated form, so a
caller can tell "empty" from "bad" and quarantine bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it: plain characters and quoted parts; an unclosed quote runs to the end of the line.
# Nothing is tried twice, so the time is linear in the length of the line.
CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'

INTEGER_RE = r"^[+-]?[0-9]+$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: Column | str) -> Column:
    """The comma-separated fields of a line, honouring double-quote quoting (all fields kept)."""
    return F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, doubled quotes inside made single."""
    quoted = field.rlike(r'^".*"$')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def parse_integer(text: Column) -> Column:
    """Optionally signed digits as bigint; null when malformed or out of range."""
    return F.when(text.rlike(INTEGER_RE), text.try_cast("bigint"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Optionally signed plain decimal with at most ``scale`` fraction and ``precision - scale`` integer digits."""
    pattern = rf"^[+-]?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?$"
    return F.when(text.rlike(pattern), text.try_cast(f"decimal({precision},{scale})"))


def parse_timestamp(text: Column, allow_t: bool = False, ntz: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T`` and a fraction when ``allow_t``); null unless a real time."""
    if allow_t:
        form = text.rlike(TIMESTAMP_RE)
        normal = F.regexp_replace(text, "T", " ")
        fmt = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
    else:
        form = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
        normal = text
        fmt = "yyyy-MM-dd HH:mm:ss"
    parsed = F.try_to_timestamp(F.when(form, normal), F.lit(fmt))
    if ntz:
        # The session zone is UTC, so the wall-clock time is kept as written.
        parsed = parsed.cast("timestamp_ntz")
    return F.when(form, parsed)


def parse_boolean(text: Column) -> Column:
    """true/false in any case, or 1/0; null otherwise."""
    low = F.lower(text)
    return (F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False)))
