"""Column expressions that split CSV text into records and fields.

A field that starts with a double quote may contain commas, line breaks and doubled quotes. Quotes
anywhere else are literal, and backslashes are always literal. The patterns use possessive
quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"?+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf"(?:{_QUOTED})?+{_UNQUOTED}"
_LINE_ENDS = r"(?:\r?\n)*+"
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_NEXT_RECORD = rf"\G{_BYTE_ORDER_MARK}{_LINE_ENDS}(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(text: Column) -> Column:
    """Split CSV text into records on LF or CRLF, header first. Empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1)


def extract_header(text: Column) -> Column:
    """Extract the header record from CSV text."""
    return F.regexp_extract(text, _NEXT_RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. An empty field, quoted or not, becomes null."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.transform(fields, _unquote_field)


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
