"""Text parsing expressions for raw landed lines: CSV fields, dates and integers.

All of it is regular-expression work inside the JVM, so parsing runs in
whole-stage code generation over every line in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted field with doubled quotes inside. Possessive repeats keep the
# matcher from recursing, so a field may be of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^,"]*+)'
CSV_LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field preceded by a comma, so every match is non-empty. A field with a
# stray quote runs to the next comma and is kept whole.
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|$)|[^,]*+)"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_line(line: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return without_carriage_return(F.regexp_replace(line, "^\ufeff", ""))


def without_carriage_return(line: Column) -> Column:
    r"""Drop one trailing carriage return. (``$`` would also match before a last one; ``\z`` is the very end.)"""
    return F.regexp_replace(line, r"\r\z", "")


def is_wellformed_csv(line: Column) -> Column:
    """True when the line is comma-separated fields with proper double-quote quoting."""
    return line.rlike(CSV_LINE_PATTERN)


def csv_fields(line: Column) -> Column:
    """The line's raw fields, quotes still on, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; an empty field (quoted or not) is NULL."""
    quoted = field.rlike(f"^{_QUOTED}$")
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return (F.when(field.isNull() | (field == "") | (field == '""'), F.lit(None).cast("string"))
            .when(quoted, inner)
            .otherwise(field))


def parse_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_bigint(text: Column) -> Column:
    """A base-10 integer that fits in 64 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
