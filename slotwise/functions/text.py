"""Text helpers built from Spark's regular-expression functions.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII-only, so the
Unicode whitespace that Python strips is spelled out, as a character class and as text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, as Python's str.strip() and str.split() see it:
# TAB..CR, FS..SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE,
# LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATH SPACE, IDEOGRAPHIC SPACE.
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WS_CHARS = "".join(map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# One at sign, text before it, a dot inside the part after it; one last line feed doesn't count.
EMAIL_SHAPE = r"\A[^@]+@[^@]+\.[^@\n]+\n?\z"
# Whitespace, but for that line feed.  One long negated class for both tests takes many times as long.
WS_INSIDE = r"(?!\n\z)" + WS


def strip_ws(c: Column) -> Column:
    """Remove Unicode whitespace at both ends; null stays null."""
    return F.btrim(c, F.lit(WS_CHARS))


def collapse_ws(c: Column) -> Column:
    """Replace each whitespace run by one space and strip both ends."""
    return F.trim(F.regexp_replace(c, WS + "+", " "))


def is_blank(c: Column) -> Column:
    """True for null or text that is empty after stripping whitespace."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def email_ok(c: Column) -> Column:
    """Email shape test; one trailing line feed is ignored; null gives false."""
    return F.coalesce(c.rlike(EMAIL_SHAPE) & ~c.rlike(WS_INSIDE), F.lit(False))


def text_or_empty(c: Column) -> Column:
    """Null printed as empty text."""
    return F.coalesce(c.cast("string"), F.lit(""))


def display_description(cleaned: Column) -> Column:
    """Display value of a cleaned description: 'N/A' when null or empty."""
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("N/A")).otherwise(cleaned)
