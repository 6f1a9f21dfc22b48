"""Parse CSV lines into fields with strict quote validation.

Spark's CSV reader silently repairs invalid quoting. These expressions reject it so that malformed
records can be quarantined. A field must either contain no double quotes or be fully quoted with
inner quotes doubled. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_fields(line: ColumnOrName, *, bare_quotes: bool = False) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is invalid.

    With `bare_quotes`, a field that does not start with a quote may contain quotes, e.g. `5" disk`.
    """
    line = as_column(line)
    field_pattern = (
        f'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
        if bare_quotes
        else f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z"),
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({field_pattern})")),
    )


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a field from `split_fields`. Return null if it is empty."""
    field = as_column(field)
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
