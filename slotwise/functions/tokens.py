"""Resource lists: comma-joined text in stored bookings, arrays in requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import strip_ws


def text_pieces(c: Column) -> Column:
    """Stripped, non-empty pieces of comma-joined text, case and repeats kept."""
    pieces = F.transform(F.split(c, ","), lambda x: strip_ws(x))
    return F.coalesce(F.filter(pieces, lambda x: x != ""), F.array().cast("array<string>"))


def text_tokens(c: Column) -> Column:
    """Set of trimmed, lower-case, non-empty tokens of comma-joined text,
    in order of first appearance; null gives the empty set."""
    return F.array_distinct(F.transform(text_pieces(c), lambda x: F.lower(x)))


def list_tokens(c: Column) -> Column:
    """Set of trimmed, lower-case, non-empty items of a list; items are not
    split further; a null list gives the empty set."""
    cleaned = F.transform(c, lambda x: F.lower(strip_ws(x)))
    kept = F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def pack_list(c: Column) -> Column:
    """Items joined with ', ' in the order given; null items skipped,
    a null list gives null."""
    return F.array_join(c, ", ")
