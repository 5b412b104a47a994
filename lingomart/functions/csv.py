"""Column expressions for parsing the landing CSV dialect.

Spark's CSV reader silently fixes input issues that a load must detect: it skips blank lines, closes
unterminated quotes, rewrites CRLF inside quotes and cannot distinguish ``""`` from an empty field
without a null sentinel. In this parser, every quote opens or closes a quoted section, and all other
characters inside that section are literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_QUOTED = r'"[^"]*+"?+'
_RECORD = rf'(?!\z)((?:[^"\r\n]++|{_QUOTED}|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD = rf',((?:[^",]++|{_QUOTED})*+)'
_QUOTED_CONTENT = r'"((?:[^"]++|"")*+)"'


def split_records(text: Column | str) -> Column:
    """Split file contents into records without line terminators. Blank lines count as records."""
    return F.regexp_extract_all(text, F.lit(_RECORD))


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD))
    return F.when(F.contains(record, F.lit('"')), quoted_fields).otherwise(
        F.split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Unquote a field. An empty field becomes null; a quoted empty field becomes ``''``."""
    quote, escaped_quote = F.lit('"'), F.lit('""')
    unescaped = F.replace(
        F.regexp_replace(field, _QUOTED_CONTENT, "$1"), escaped_quote, quote
    )
    return F.when(field.contains(escaped_quote), unescaped).when(
        field != "", F.replace(field, quote)
    )


def quote_parity(text: Column | str) -> Column:
    """Return 1 if the text contains an odd number of quotes, otherwise 0."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2
