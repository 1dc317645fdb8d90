"""Column functions for list-valued strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_terminated(col: Column | str, sep: str = "|") -> Column:
    """Split a separator-terminated list, always dropping the last piece.

    'Q1|Q2|' gives [Q1, Q2]; an unterminated 'Q1|Q2' gives [Q1]; 'Q1', '' and
    null give [].  Pieces keep their order and are not trimmed.
    """
    pieces = F.split(F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit("")),
                     "\\" + sep, -1)
    return F.slice(pieces, 1, F.size(pieces) - 1)


def parse_list_string(col: Column | str) -> Column:
    """Read a list written as a string such as "['Q1', 'Q2']".

    Brackets, spaces and apostrophes are deleted and the rest is split at
    commas, so '[]' reads as [''] and elements lose inner spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.translate(c, "[] '", ""), ",", -1)


def format_list_string(col: Column | str) -> Column:
    """Write an array of strings as "['a', 'b']" ('[]' when empty)."""
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.transform(F.coalesce(c, F.array().cast("array<string>")),
                         lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))
