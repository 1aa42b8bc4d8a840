"""DuckDB statements of what the timeline jobs return, for the default
reporting date and selection."""

from __future__ import annotations

from slotwise.plans import sqlparts as S
from slotwise.plans.common import AS_OF

_PARSABLE = "booking_date IS NOT NULL AND start_h IS NOT NULL AND end_h IS NOT NULL"
_RES_WIN = f"booking_date >= DATE '{AS_OF}' - 1 AND booking_date < DATE '{AS_OF}' + 10"
_ROOM_WIN = f"booking_date >= DATE '{AS_OF}' - 7 AND booking_date < DATE '{AS_OF}' + 21"

_KEPT = (f"sel AS (SELECT lower({S.strip('(SELECT arg_min(resource, ordinal) FROM resource_catalog)')}) AS token), "
         f"kept AS (SELECT * FROM resource_bookings WHERE list_contains({S.text_tokens('resource_type')}, "
         "(SELECT token FROM sel)))")

_CATALOG = (
    f"cat AS (SELECT key, arg_max(name, ordinal) AS resource, max(ordinal) AS ordinal, "
    f"arg_max_null(color, ordinal) AS color FROM (SELECT lower({S.strip('resource')}) AS key, "
    f"{S.strip('resource')} AS name, ordinal, color FROM resource_catalog WHERE resource IS NOT NULL) GROUP BY key)")

_BARS = (
    f"{_KEPT}, " + S.parsed("kept") + f", w AS (SELECT * FROM p WHERE {_PARSABLE} AND {_RES_WIN}), {_CATALOG}, "
    f"pieces AS (SELECT id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (SELECT id, "
    f"unnest({S.text_pieces('resource_type')}) AS token, "
    f"unnest(generate_series(1, len({S.text_pieces('resource_type')}))) AS pos FROM w)), "
    "bars AS (SELECT w.id, pieces.pos, w.booking_date, cat.resource, cat.ordinal, w.start_h, w.end_h, "
    "CASE WHEN w.end_h - w.start_h > 0 THEN w.end_h - w.start_h ELSE 0.25 END AS dur_h, "
    f"coalesce(cat.color, '{S.DEFAULT_COLOR}') AS color FROM pieces JOIN cat ON lower(pieces.token) = cat.key "
    "JOIN w ON w.id = pieces.id), "
    "slots AS (SELECT *, CAST(row_number() OVER (PARTITION BY booking_date ORDER BY start_h, id, pos) - 1 AS INTEGER) "
    "AS slot_idx, count(*) OVER (PARTITION BY booking_date) AS n_day FROM bars), "
    "peak AS (SELECT greatest(coalesce(max(n_day), 0), 1) AS peak FROM slots), "
    "laid AS (SELECT slots.*, CAST(least(greatest(floor(86400000.0::DOUBLE * (0.60::DOUBLE / CAST(peak AS DOUBLE))), "
    "216000), 30239999) AS BIGINT) AS width_ms FROM slots, peak), "
    "placed AS (SELECT *, (slot_idx - (n_day - 1) / 2.0::DOUBLE) * ((CAST(width_ms AS DOUBLE) / 86400000.0::DOUBLE) "
    "* 1.08::DOUBLE) AS offset_days FROM laid), "
    "timeline AS (SELECT *, CAST(booking_date AS TIMESTAMP) + to_microseconds(CAST(round(offset_days * "
    "86400000000.0::DOUBLE) AS BIGINT)) AS x_pos FROM placed)")

RESOURCE_TIMELINE_SQL = (f"WITH {_BARS} SELECT id, pos, booking_date, resource, start_h, end_h, dur_h, slot_idx, "
                         "width_ms, offset_days, x_pos, color FROM timeline")
BARS_PER_DAY_SQL = f"WITH {_BARS} SELECT booking_date, CAST(count(*) AS BIGINT) AS bars FROM bars GROUP BY ALL"
PEAK_BARS_SQL = (f"WITH {_BARS}, d AS (SELECT count(*) AS n FROM bars GROUP BY booking_date) "
                 "SELECT CAST(greatest(coalesce(max(n), 0), 1) AS BIGINT) AS peak FROM d")
SLOT_INDEX_SQL = f"WITH {_BARS} SELECT id, pos, booking_date, slot_idx FROM timeline"
SLOT_LAYOUT_SQL = (f"WITH {_BARS} SELECT id, pos, CAST(n_day AS BIGINT) AS n_day, width_ms, offset_days, x_pos "
                   "FROM timeline")
RESOURCE_SERIES_SQL = (
    f"WITH {_BARS} SELECT ordinal, resource, list({{'booking_date': booking_date, 'slot_idx': slot_idx, "
    "'id': id, 'pos': pos} ORDER BY booking_date, slot_idx) AS bars FROM timeline GROUP BY ordinal, resource")


def _status(kept: str, bars: str | None, window: str, back: int, ahead: int) -> str:
    bars_count = "(SELECT count(*) FROM bars)" if bars else "1"
    return (
        f"WITH {kept}, " + S.parsed("kept") + (f", {bars}" if bars else "") + ", "
        f"agg AS (SELECT count(*) AS n_s, count(*) FILTER ({_PARSABLE}) AS n_p, "
        f"count(*) FILTER ({_PARSABLE} AND {window}) AS n_w, "
        f"count(*) FILTER ({_PARSABLE} AND end_h <= start_h) AS n_inv, "
        f"min(booking_date) FILTER ({_PARSABLE}) AS min_d, max(booking_date) FILTER ({_PARSABLE}) AS max_d, "
        f"{bars_count} AS n_bars FROM p), "
        "r AS (SELECT *, CASE WHEN n_s = 0 THEN 'empty_df' WHEN n_p = 0 THEN 'all_rows_unparsable' "
        "WHEN n_w = 0 THEN 'out_of_window' WHEN n_bars = 0 THEN 'no_canonical_rows' ELSE 'ok' END AS reason FROM agg) "
        "SELECT reason, CASE WHEN reason = 'ok' THEN CAST(n_w AS BIGINT) END AS rows_plotted, "
        "CASE WHEN reason = 'ok' THEN CAST(n_inv AS BIGINT) END AS invalid_durations, "
        f"CASE WHEN reason = 'out_of_window' THEN CAST(DATE '{AS_OF}' - {back} AS TIMESTAMP) END AS window_start, "
        f"CASE WHEN reason = 'out_of_window' THEN CAST(DATE '{AS_OF}' + {ahead} AS TIMESTAMP) END AS window_end, "
        "CASE WHEN reason = 'out_of_window' THEN min_d END AS min_date, "
        "CASE WHEN reason = 'out_of_window' THEN max_d END AS max_date FROM r")


_RES_BARS_ONLY = _BARS[len(_KEPT) + 2:].replace(S.parsed("kept"), S.parsed("kept", "q")).replace(
    "w AS (SELECT * FROM p WHERE", "w AS (SELECT * FROM q WHERE", 1)
RESOURCE_TIMELINE_STATUS_SQL = _status(_KEPT, _RES_BARS_ONLY, _RES_WIN, 1, 10)
ROOM_TIMELINE_STATUS_SQL = _status("kept AS (SELECT * FROM room_bookings)", None, _ROOM_WIN, 7, 21)

_ROOMS = (
    "WITH " + S.parsed("room_bookings") + f", w AS (SELECT * FROM p WHERE {_PARSABLE} AND {_ROOM_WIN}), "
    "firsts AS (SELECT arg_min(id, (booking_date, start_h, id)) AS fid FROM w GROUP BY conference_type), "
    "tl AS (SELECT w.id, w.booking_date, w.conference_type AS room, w.start_h, w.end_h, "
    "CASE WHEN w.end_h - w.start_h > 0 THEN w.end_h - w.start_h ELSE 0.25 END AS dur_h, "
    f"coalesce(c.color, '{S.DEFAULT_COLOR}') AS color, w.id IN (SELECT fid FROM firsts) AS first_in_room, "
    f"CASE WHEN coalesce({S.collapse('w.booking_description')}, '') = '' THEN 'N/A' "
    f"ELSE {S.collapse('w.booking_description')} END AS description, w.person_name, w.company_name, "
    "w.start_text, w.end_text FROM w LEFT JOIN room_catalog c ON c.room = w.conference_type)")

ROOM_TIMELINE_SQL = (f"{_ROOMS} SELECT id, booking_date, room, start_h, end_h, dur_h, color, first_in_room, "
                     "description FROM tl")
FIRST_PER_ROOM_SQL = f"{_ROOMS} SELECT id, first_in_room FROM tl"

BAR_LABELS_SQL = (
    f"SELECT * FROM ({_ROOMS} SELECT 'rooms' AS scope, id, {S.e('person_name')} AS person, "
    f"{S.e('company_name')} AS company, strftime(booking_date, '%Y-%m-%d') AS date_text, start_text AS from_text, "
    "end_text AS to_text, description FROM tl) UNION ALL SELECT * FROM ("
    f"WITH {_BARS} SELECT DISTINCT 'resources' AS scope, w.id, {S.e('w.person_name')} AS person, "
    f"{S.e('w.company_name')} AS company, strftime(w.booking_date, '%Y-%m-%d') AS date_text, "
    "w.start_text AS from_text, w.end_text AS to_text, CAST(NULL AS VARCHAR) AS description "
    "FROM w WHERE w.id IN (SELECT id FROM bars))")
