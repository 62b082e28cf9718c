"""CSV lines as Spark expressions: quote-aware field splitting and strict value checks.

Fields are comma-separated; a field may be double-quoted, with ``""`` standing for a
quote inside it. An unquoted empty field is NULL and a quoted empty field is ''.
Splitting runs as one built-in ``regexp_extract_all`` per line, so it stays in the
JVM and needs no Python worker.

The pattern reads one field after each comma of ``',' + line``. Prefixing the comma
means every match consumes at least one character, so a leading empty field is not
lost to an empty match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so a long quoted field needs no recursion. A quote that never closes makes
# the second branch match, which ``is_well_formed`` tells apart.
FIELD_PATTERN = r',("(?:[^"]|"")*+"|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]|"")*+"$'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def raw_fields(line: Column) -> Column:
    """Array of the line's fields as written (quoted fields keep their quotes)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def is_well_formed(fields: Column, line: Column) -> Column:
    """True when every opening quote closes and the fields cover the whole line.

    Each match is a comma followed by one field, so the fields rejoined with commas
    give back the line exactly when nothing was skipped between matches.
    """
    closed = F.forall(fields, lambda field: ~field.startswith('"') | field.rlike(QUOTED_PATTERN))
    return (F.array_join(fields, ",") == line) & closed


def field_value(fields: Column, index: int) -> Column:
    """The ``index``-th field (0-based) as text: unquoted, NULL when empty or missing."""
    raw = F.get(fields, index)
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2),
               F.regexp_replace(inner, '""', '"'))
        .when(raw == "", F.lit(None).cast("string"))
        .otherwise(raw)
    )


def is_integer_text(value: Column) -> Column:
    return value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull()


def is_timestamp_text(value: Column) -> Column:
    return value.rlike(TIMESTAMP_PATTERN) & value.try_cast("timestamp_ntz").isNotNull()


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when the text is a plain decimal that fits after rounding half away from zero."""
    return value.rlike(DECIMAL_PATTERN) & value.try_cast(f"decimal({precision},{scale})").isNotNull()


def path_part(path: Column, index: int) -> Column:
    """The ``index``-th '/'-separated part of a path (0-based)."""
    return F.get(F.split(path, "/"), index)
