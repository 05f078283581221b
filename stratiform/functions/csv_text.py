"""Column expressions for CSV text: field splitting, missing-value tokens, type tests.

Everything here is a built-in Spark expression (regular expressions and
higher-order functions), so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field, case-sensitive spellings of a missing value, as the common
# CSV readers of the Python data stack treat them by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A quoted text up to its closing quote: doubled quotes and line breaks belong to it.
# Possessive quantifiers keep the regex engine from backtracking through long notes.
QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
# One field after a separating comma. Only a quote at its start opens a quoted text;
# what follows the closing quote belongs to the field too.
FIELD_PATTERN = rf',({QUOTED_PATTERN}"[^,]*+|[^,]*+)'
# A line whose last field is a quoted text without its closing quote.
OPEN_PATTERN = rf'^(?:(?:{QUOTED_PATTERN}"[^,]*+|[^",][^,]*+|),)*+{QUOTED_PATTERN}\z'

# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional exponent, or infinity in any case, optionally signed.
NUMBER_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"
# The spellings of a boolean.
BOOLEAN_VALUES = ("True", "TRUE", "true", "False", "FALSE", "false")


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return: CR LF ends a line."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def opens_quote(line: Column) -> Column:
    """True when a line that starts a record ends within a quoted field."""
    return line.contains('"') & line.rlike(OPEN_PATTERN)


def keeps_quote(line: Column) -> Column:
    """True when a line that starts within a quoted field also ends within one."""
    return ~line.contains('"') | F.concat(F.lit('"'), line).rlike(OPEN_PATTERN)


def unquote(field: Column) -> Column:
    """The value of one raw CSV field.

    The quotes around a leading quoted text go and doubled quotes in it become single; text after the
    closing quote follows as it is.
    """
    closed = field.startswith('"') & field.rlike(f'^{QUOTED_PATTERN}"')
    quoted = F.regexp_extract(field, f'^{QUOTED_PATTERN}"', 0)
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    after = F.substring(field, F.length(quoted) + 1, F.length(field))
    return F.when(closed, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(field)


def split_fields(record: Column) -> Column:
    """The fields of one CSV record (which may span lines) as ``array<string>``."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def is_null_token(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """True when the whole value equals one of the missing-value tokens."""
    return value.isin(list(tokens))


def null_if_token(value: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null when the whole value equals a missing-value token, else the value unchanged."""
    return F.when(value.isNull() | is_null_token(value, tokens), F.lit(None).cast("string")).otherwise(value)


def fits_bigint(value: Column) -> Column:
    """An integer within 64 bits."""
    return value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()


def fits_double(value: Column) -> Column:
    """A decimal number, with optional exponent, or infinity; optionally signed."""
    return value.rlike(NUMBER_PATTERN)


def fits_boolean(value: Column) -> Column:
    """One of the six spellings of true and false."""
    return value.isin(list(BOOLEAN_VALUES))


def cast_text(value: Column, type_name: str) -> Column:
    """Cast inferred text to its column type; text that does not fit becomes null."""
    if type_name == "string":
        return value
    if type_name == "boolean":
        return F.when(value.isin("True", "TRUE", "true"), F.lit(True)).when(
            value.isin("False", "FALSE", "false"), F.lit(False)
        )
    return value.try_cast(type_name)


def fits_type(value: Column, type_name: str) -> Column:
    """True when a non-null text value converts to ``type_name`` exactly."""
    if type_name in ("string",):
        return F.lit(True)
    if type_name in ("bigint", "long"):
        return fits_bigint(value)
    if type_name in ("int", "integer"):
        return value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull()
    if type_name == "double":
        return fits_double(value)
    if type_name == "boolean":
        return fits_boolean(value)
    return value.try_cast(type_name).isNotNull()
