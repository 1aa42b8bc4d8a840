"""Time-of-day parsing as column expressions.

Stored times arrive as free text in several shapes ('9:30', '9.30',
'0 days 09:30:00', '2024-01-05 09:30:00', '9:30 PM', ...).  ``normalize_time``
rewrites the readable ones as HH:MM:SS and passes the rest through;
``time_parts`` then accepts only a strict HH:MM:SS within one day.  Times are
carried as integer seconds since midnight; Spark's TIME type is not used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import WS, strip_ws

STRICT_HMS = r"\A([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
_TWO_PARTS = r"\A([0-9]{1,2}):([0-9]{1,2})\z"
_HMS = r"\A([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
_AMPM = r"\A([0-9]{1,2}):([0-5][0-9]) ([AaPp][Mm])\z"
_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
_LAST_WORD = r"([^" + WS[1:-1] + r"]*)\z"


def let(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` bound once.

    Filters on parsed columns are pushed below the projections that compute
    them, with every reference inlined; binding each stage once keeps the
    inlined expression linear in size."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _first_stage(c: Column) -> Column:
    """Stripped text with dots as colons; for 'N days ...' its last word."""
    s1 = F.regexp_replace(strip_ws(c), r"\.", ":")
    return F.regexp_replace(s1, r"(?s)\A(?=.*days).*?" + _LAST_WORD, "$1")


def _second_stage(s: Column) -> Column:
    """HH:MM:SS for the readable shapes of first-stage text ``s``."""
    parts = F.split(s, ":")

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i + 1))

    digits = F.regexp_extract_all(s, F.lit("([0-9]+)"), 1)
    ap_h = F.try_element_at(digits, F.lit(1)).try_cast("int")
    ap_h24 = F.pmod(ap_h, F.lit(12)) + F.when(F.lower(s).endswith("pm"), 12).otherwise(0)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        # Most stored times are already strict HH:MM:SS, which every rule
        # below maps to itself: one test settles them.
        .when(s.rlike(STRICT_HMS), s)
        .when(s.rlike(_TWO_PARTS),
              F.format_string("%02d:%02d:00", part(0).try_cast("int"), part(1).try_cast("int")))
        .when(s.rlike(_HMS) & (part(0).try_cast("int") <= 23),
              F.format_string("%02d:%s:%s", part(0).try_cast("int"), part(1), part(2)))
        .when(s.rlike(_AMPM) & ap_h.between(1, 12),
              F.format_string("%02d:%s:00", ap_h24, F.try_element_at(digits, F.lit(2))))
        .when(s.rlike(_DATETIME), F.substring(s, 12, 8))
        .otherwise(s)
    )


def normalize_time(c: Column) -> Column:
    """Rewrite a stored time as HH:MM:SS where it can be read; other text is
    returned stripped, with dots as colons; null stays null."""
    return let(_first_stage(c), _second_stage)


def with_normalized_time(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add column ``out``: ``normalize_time`` of column ``raw``."""
    return df.withColumn(out, normalize_time(F.col(raw)))


def strict_parts(text: Column) -> Column:
    """[h, m, s] of strict HH:MM:SS text (hours 00-23), else null."""
    return let(text, lambda t: F.when(t.rlike(STRICT_HMS), F.split(t, ":").cast("array<int>")))


def parts_seconds(parts: Column) -> Column:
    return let(parts, lambda p: p[0] * 3600 + p[1] * 60 + p[2])


def parts_hours(parts: Column) -> Column:
    """h + m / 60 + s / 3600, added left to right in double precision."""
    return let(parts, lambda p: p[0].cast("double") + p[1].cast("double") / F.lit(60.0)
               + p[2].cast("double") / F.lit(3600.0))


def strict_seconds(text: Column) -> Column:
    """Seconds since midnight of strict HH:MM:SS text, else null."""
    return parts_seconds(strict_parts(text))


def strict_hours(text: Column) -> Column:
    """Fractional hours of strict HH:MM:SS text, else null."""
    return parts_hours(strict_parts(text))


def at_seconds(day: Column, seconds: Column) -> Column:
    """Midnight of ``day`` plus ``seconds``, as a timestamp without zone."""
    return F.timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))
