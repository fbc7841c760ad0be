"""Column expressions for tokenising CSV text and parsing numbers.

``from_csv`` requires a fixed schema and one record per value, whereas these expressions handle
whole files with varying schemas. All regex quantifiers are possessive, which avoids backtracking
and stack overflows on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import as_column

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Match an opening quote only at the start of a field, so a stray quote cannot consume later records.
_QUOTED_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_BARE_CR_PATTERN = r"\r(?!\n)"
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN}|"|{_BARE_CR_PATTERN})++'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_NUMBER_PATTERN = r"\A *+([+-]?+[0-9]++(?:\.[0-9]++)?+) *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?+[0-9]++)(?:\.[0-9]++)?+ *+\z"


def strip_bom(text: Column | str) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, preserving quoted newlines and dropping empty lines and the BOM."""
    return F.regexp_extract_all(strip_bom(text), F.lit(_RECORD_PATTERN), 0)


def _split_quoted_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    length = F.length(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    content = F.substring(field, 2, length - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def csv_fields(record: Column | str) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""
    record = as_column(record)
    unquoted_fields = F.transform(_split_quoted_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def csv_width(record: Column | str) -> Column:
    """Return the number of fields in a record."""
    record = as_column(record)
    fields = F.when(record.contains('"'), _split_quoted_fields(record)).otherwise(
        F.split(record, ",")
    )
    return F.size(fields)


def to_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign, fraction and padding as a 32-bit integer; null if invalid.

    The fraction is truncated, because spreadsheets export counts as ``3.0`` when the column has
    missing values.
    """
    text = as_column(text)
    # Fast path: nearly all values are plain digits, which a cast validates much faster than the regex.
    is_plain_int = ~text.contains(".") & (text.try_cast("int").cast("string") == text)
    return (
        F.when(is_plain_int, text)
        .otherwise(F.regexp_extract(text, _INTEGER_PATTERN, 1))
        .try_cast("int")
    )


def to_number(text: Column | str) -> Column:
    """Parse digits with an optional sign, fraction and padding as a double; null if invalid."""
    return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")
