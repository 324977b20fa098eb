"""Parse CSV text stored in a column.

Spark's CSV reader expects all files to share a schema, and ``from_csv`` parses a single record and accepts unclosed
quotes. Incoming files each have their own header and may be truncated, so they are parsed here. A quote is special
only at the start of a field, lines end in LF or CRLF, and backslashes are not escape characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_LINE_ENDS = r"(?:\r?\n)*+"
_BYTE_ORDER_MARK = r"\x{FEFF}"
_FILE_START = rf"\A{_BYTE_ORDER_MARK}?+{_LINE_ENDS}"


def extract_header(content: Column) -> Column:
    """Return the first record after any byte order mark and empty lines, or an empty string if there is none."""
    return F.regexp_extract(content, f"{_FILE_START}({_RECORD})", 1)


def has_data_records(content: Column) -> Column:
    """Check whether any non-empty line follows the header."""
    return content.rlike(f"(?s){_FILE_START}{_RECORD}{_LINE_ENDS}.")


def split_records(content: Column) -> Column:
    """Split CSV text into raw records, starting with the header and skipping empty lines."""
    return F.regexp_extract_all(
        content, F.lit(rf"\G(?:{_FILE_START})?+(?!\z)({_RECORD}){_LINE_ENDS}"), 1
    )


def fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f',((?:"{_QUOTED_TEXT})?+[^,]*+)'), 1
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_unclosed_quote(field: Column) -> Column:
    """Check whether the field has an unclosed opening quote. Such a field extends to the end of the file."""
    return field.rlike(rf'\A"{_QUOTED_TEXT}\z')
