"""DuckDB SQL fragments shared by the reference queries in ``*_sql`` modules.

They restate the cleaning rules independently of the Spark code: Unicode
whitespace, time normalization, strict HH:MM:SS parsing and resource tokens.
Each helper returns SQL text; stages are chained through CTEs so that no
expression is repeated inside another.
"""

from __future__ import annotations

# Unicode whitespace as Python's str.strip() sees it (RE2 and Java syntax alike).
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NOT_WS = WS.replace("[", "[^", 1)
NOT_WS_AT = WS.replace("[", "[^@", 1)
STRICT = r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
DEFAULT_COLOR = "#E53935"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '\A{WS}+|{WS}+\z', '', 'g')"


def collapse(x: str) -> str:
    return strip(rf"regexp_replace({x}, '{WS}+', ' ', 'g')")


def blank(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '')"


def stage1(x: str) -> str:
    """Stripped, dots as colons (CTE stage; refer to its result by name)."""
    return f"replace({strip(x)}, '.', ':')"


def stage2(s1: str) -> str:
    return rf"CASE WHEN contains({s1}, 'days') THEN regexp_extract({s1}, '({NOT_WS}*)\z', 1) ELSE {s1} END"


def stage3(raw: str, s: str) -> str:
    """Normalized HH:MM:SS text from stage-2 text ``s``."""
    h = f"TRY_CAST(split_part({s}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({s}, ':', 2) AS INTEGER)"
    ap_h = f"TRY_CAST(regexp_extract({s}, '^([0-9]+)', 1) AS INTEGER)"
    ap_m = f"regexp_extract({s}, ':([0-9]+)', 1)"
    pm = f"(CASE WHEN lower({s}) LIKE '%pm' THEN 12 ELSE 0 END)"
    return (f"CASE WHEN {raw} IS NULL THEN NULL "
            f"WHEN regexp_full_match({s}, '([0-9]{{1,2}}):([0-9]{{1,2}})') THEN printf('%02d:%02d:00', {h}, {m}) "
            f"WHEN regexp_full_match({s}, '([0-9]{{1,2}}):([0-5][0-9]):([0-5][0-9])') AND {h} <= 23 "
            f"THEN printf('%02d:%s:%s', {h}, split_part({s}, ':', 2), split_part({s}, ':', 3)) "
            f"WHEN regexp_full_match({s}, '([0-9]{{1,2}}):([0-5][0-9]) ?([AaPp][Mm])') AND {ap_h} BETWEEN 1 AND 12 "
            f"THEN printf('%02d:%s:00', {ap_h} % 12 + {pm}, {ap_m}) "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN substr({s}, 12, 8) "
            f"ELSE {s} END")


def strict_hours(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '{STRICT}') THEN "
            f"CAST(split_part({t}, ':', 1) AS DOUBLE) + CAST(split_part({t}, ':', 2) AS DOUBLE) / 60.0 "
            f"+ CAST(split_part({t}, ':', 3) AS DOUBLE) / 3600.0 END")


def strict_seconds(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '{STRICT}') THEN "
            f"CAST(split_part({t}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({t}, ':', 2) AS INTEGER) * 60 "
            f"+ CAST(split_part({t}, ':', 3) AS INTEGER) END")


def parsed(table: str, name: str = "p") -> str:
    """CTEs ending in ``name``: every column of ``table`` plus start_text,
    end_text, start_h, end_h, start_sec, end_sec."""
    return (f"{name}_1 AS (SELECT *, {stage1('start_time')} AS _s1, {stage1('end_time')} AS _e1 FROM {table}), "
            f"{name}_2 AS (SELECT *, {stage2('_s1')} AS _s2, {stage2('_e1')} AS _e2 FROM {name}_1), "
            f"{name}_3 AS (SELECT * EXCLUDE (_s1, _e1, _s2, _e2), {stage3('start_time', '_s2')} AS start_text, "
            f"{stage3('end_time', '_e2')} AS end_text FROM {name}_2), "
            f"{name} AS (SELECT *, {strict_hours('start_text')} AS start_h, {strict_hours('end_text')} AS end_h, "
            f"{strict_seconds('start_text')} AS start_sec, {strict_seconds('end_text')} AS end_sec FROM {name}_3)")


def text_pieces(x: str) -> str:
    return (f"coalesce(list_filter(list_transform(string_split({x}, ','), lambda t: {strip('t')}), lambda t: t <> ''), "
            f"[]::VARCHAR[])")


def ordered_distinct(lst: str) -> str:
    return f"list_filter({lst}, lambda t, i: list_position({lst}, t) = i)"


def text_tokens(x: str) -> str:
    return ordered_distinct(f"list_transform({text_pieces(x)}, lambda t: lower(t))")


def list_tokens(x: str) -> str:
    inner = f"list_filter(list_transform({x}, lambda t: lower({strip('t')})), lambda t: t IS NOT NULL AND t <> '')"
    return f"coalesce({ordered_distinct(inner)}, []::VARCHAR[])"


def request_seconds(x: str) -> str:
    return strict_seconds(x)


def local_time(x: str) -> str:
    """UTC to Asia/Kolkata wall time: a fixed +05:30 offset."""
    return f"({x} + INTERVAL 330 MINUTE)"


def e(x: str) -> str:
    """Null printed as empty text."""
    return f"coalesce(CAST({x} AS VARCHAR), '')"
