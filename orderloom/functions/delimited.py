"""Column expressions for parsing the delimited export format.

Fields are separated by '~' and records by LF or CRLF. A field that starts with a double quote runs
to the closing quote and may contain separators, line breaks and doubled quotes. Backslashes are not
escape characters. Spark's CSV source matches columns by position across files, so it cannot read
files with differing headers in one scan; these expressions can.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "~"

_MAX_ARRAY_LENGTH = 2**31 - 2

# Possessive quantifiers keep matching linear and avoid stack overflows on long values.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^{SEPARATOR}\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:{SEPARATOR}{_FIELD})*+"
_FIRST_LINE = r"^(?:[^\r\n]++|\r(?!\n))*+"


def extract_header_line(content: str = "content") -> Column:
    """Return a file's first line, without its line ending."""
    return F.regexp_extract(F.substring_index(content, "\n", 2), _FIRST_LINE, 0)


def split_header(header: Column) -> Column:
    """Split a header line into column names. An empty line yields an empty array."""
    return F.when(header == "", F.array().cast("array<string>")).otherwise(
        F.split(header, SEPARATOR)
    )


def extract_column_names(content: str = "content") -> Column:
    """Return the lowercase column names used to match fields, skipping leading blank lines and byte order marks."""
    line = F.substring_index(
        F.ltrim(content, F.lit("\N{BYTE ORDER MARK}\r\n")), "\n", 1
    )
    return split_header(F.lower(F.rtrim(line, F.lit("\r"))))


def record_texts(content: str = "content") -> Column:
    """Return the raw text of each record after the header, skipping blank lines."""
    return F.slice(
        F.regexp_extract_all(content, F.lit(_RECORD), 0), 2, _MAX_ARRAY_LENGTH
    )


def has_records(content: str = "content") -> Column:
    """Return true if anything other than line breaks follows the first line."""
    return F.col(content).rlike(r"^[^\n]*+\n[\r\n]*+[^\r\n]")


def split_fields(record: str = "record") -> Column:
    """Split a record into unquoted values, preserving empty fields, including trailing ones."""
    text = F.col(record)
    has_quoted_field = text.startswith('"') | text.contains(SEPARATOR + '"')
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(SEPARATOR)), F.lit(f"({_FIELD}){SEPARATOR}|(?s).++"), 0
    )
    return F.when(has_quoted_field, F.transform(raw_fields, _parse_field)).otherwise(
        F.split(text, SEPARATOR)
    )


def _parse_field(terminated: Column) -> Column:
    field = F.left(terminated, F.length(terminated) - 1)
    unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return F.when(terminated.startswith('"'), unquoted).otherwise(field)
