"""Split CSV text into lines and fields when the schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',((?:"[^"]*+"?|[^",]++)*+)'


def split_lines(content: Column) -> Column:
    """Split on LF or CRLF, ignoring one trailing newline."""
    return F.split(F.regexp_replace(content, r"\r?\n\z", ""), r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Lines without quotes skip the field regex."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
