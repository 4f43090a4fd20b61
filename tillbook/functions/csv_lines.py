"""Split raw CSV text into lines and fields.

``from_csv`` silently repairs stray quotes and pads short lines. Ingestion has to account for
every line, so these expressions accept only well-formed ones: each field either contains no
commas or quotes, or is quoted with embedded quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_LINE_END_PATTERN = r"\r?\n"


def lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, keeping empty lines."""
    return split(text, _LINE_END_PATTERN)


def header_line(text: Column) -> Column:
    """Extract the first line, stripping any byte order mark."""
    return regexp_extract(text, rf"(?s)\A\uFEFF?(.*?)(?:{_LINE_END_PATTERN}|\z)", 1)


def fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
