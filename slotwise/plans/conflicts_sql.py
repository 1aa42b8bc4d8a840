"""DuckDB statements of what the clash jobs return."""

from __future__ import annotations

from slotwise.plans import sqlparts as S

_STORED = "booking_date IS NOT NULL AND start_sec IS NOT NULL AND end_sec IS NOT NULL"


def _requests(table: str, extra: str) -> str:
    return (f"rq AS (SELECT DISTINCT * FROM {table}), "
            f"r AS (SELECT id, booking_date, {extra}, {S.strict_seconds('start_time')} AS s, "
            f"{S.strict_seconds('end_time')} AS e FROM rq)")


_ROOM_PAIRS = (
    _requests("room_requests", "lower(conference_type) AS room") + ", " + S.parsed("room_bookings") + ", "
    f"b AS (SELECT *, lower(conference_type) AS room FROM p WHERE {_STORED}), "
    "pairs AS (SELECT r.id AS request_id, b.id AS booking_id, "
    f"'Existing booking in [' || {S.e('b.conference_type')} || '] by [' || {S.e('b.person_name')} || ' (' || "
    f"{S.e('b.company_name')} || ')] from ' || {S.e('b.start_text')} || ' to ' || {S.e('b.end_text')} || '.' "
    "AS message FROM r JOIN b ON r.booking_date = b.booking_date AND r.room = b.room "
    "AND r.s < b.end_sec AND r.e > b.start_sec WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.e > r.s)")

_SHARED = ("CASE WHEN len(bt) = 0 THEN coalesce(b.resource_type, '') "
           "WHEN len(rt) = 0 THEN array_to_string(list_sort(bt), ', ') "
           "ELSE array_to_string(list_sort(list_intersect(rt, bt)), ', ') END")

_RES_PAIRS = (
    _requests("resource_requests", f"{S.list_tokens('resources')} AS rt") + ", " + S.parsed("resource_bookings") +
    f", b AS (SELECT *, {S.text_tokens('resource_type')} AS bt FROM p WHERE {_STORED}), "
    "pairs AS (SELECT r.id AS request_id, b.id AS booking_id, (len(rt) = 0 OR len(bt) = 0) AS wildcard, "
    f"{_SHARED} AS shared, 'Existing booking for [' || {_SHARED} || '] by [' || {S.e('b.person_name')} || "
    f"' (' || {S.e('b.company_name')} || ')] from ' || {S.e('b.start_text')} || ' to ' || "
    f"{S.e('b.end_text')} || '.' AS message "
    "FROM r JOIN b ON r.booking_date = b.booking_date AND r.s < b.end_sec AND r.e > b.start_sec "
    "WHERE r.s IS NOT NULL AND r.e IS NOT NULL AND r.e > r.s "
    "AND (len(rt) = 0 OR len(bt) = 0 OR len(list_intersect(rt, bt)) > 0))")

ROOM_CONFLICTS_SQL = f"WITH {_ROOM_PAIRS} SELECT request_id, booking_id FROM pairs"
RESOURCE_CONFLICTS_SQL = f"WITH {_RES_PAIRS} SELECT request_id, booking_id, wildcard FROM pairs"
WILDCARD_CONFLICTS_SQL = f"WITH {_RES_PAIRS} SELECT request_id, booking_id FROM pairs WHERE wildcard"
SHARED_RESOURCES_SQL = f"WITH {_RES_PAIRS} SELECT request_id, booking_id, shared FROM pairs"
CONFLICT_MESSAGES_SQL = (
    f"SELECT 'rooms' AS scope, * FROM (WITH {_ROOM_PAIRS} SELECT request_id, booking_id, message FROM pairs) "
    f"UNION ALL SELECT 'resources', * FROM (WITH {_RES_PAIRS} SELECT request_id, booking_id, message FROM pairs)")


def _verdicts(pairs: str) -> str:
    return (
        f"WITH {pairs}, firsts AS (SELECT request_id, min(booking_id) AS bid, arg_min(message, booking_id) AS msg "
        "FROM pairs GROUP BY request_id), "
        "t AS (SELECT r.*, (booking_date IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL) AS timed FROM r) "
        "SELECT t.id AS request_id, CASE WHEN timed AND e <= s THEN true WHEN timed THEN f.bid IS NOT NULL "
        "ELSE false END AS has_conflict, CASE WHEN timed AND e > s THEN f.bid END AS conflict_id, "
        "CASE WHEN timed AND e <= s THEN 'End time must be after start time.' WHEN timed THEN f.msg END "
        "AS details FROM t LEFT JOIN firsts f ON f.request_id = t.id")


ROOM_CONFLICT_VERDICTS_SQL = _verdicts(_ROOM_PAIRS)
RESOURCE_CONFLICT_VERDICTS_SQL = _verdicts(_RES_PAIRS)

CONFLICT_FREE_ROOM_REQUESTS_SQL = (
    f"SELECT q.* FROM (SELECT DISTINCT * FROM room_requests) q JOIN ({ROOM_CONFLICT_VERDICTS_SQL}) v "
    "ON v.request_id = q.id WHERE NOT v.has_conflict")
CONFLICT_FREE_RESOURCE_REQUESTS_SQL = (
    f"SELECT q.* FROM (SELECT DISTINCT * FROM resource_requests) q JOIN ({RESOURCE_CONFLICT_VERDICTS_SQL}) v "
    "ON v.request_id = q.id WHERE NOT v.has_conflict")

ROOM_DOUBLE_BOOKINGS_SQL = (
    "WITH " + S.parsed("room_bookings") + f", b AS (SELECT id, booking_date, lower(conference_type) AS room, "
    f"start_sec AS s, end_sec AS e FROM p WHERE {_STORED} AND conference_type IS NOT NULL) "
    "SELECT a.id AS first_id, c.id AS second_id FROM b a JOIN b c ON a.booking_date = c.booking_date "
    "AND a.room = c.room AND a.id < c.id AND a.s < c.e AND a.e > c.s")

RESOURCE_DOUBLE_BOOKINGS_SQL = (
    "WITH " + S.parsed("resource_bookings") + f", b AS (SELECT id, booking_date, "
    f"{S.text_tokens('resource_type')} AS t, start_sec AS s, end_sec AS e FROM p WHERE {_STORED}) "
    "SELECT a.id AS first_id, c.id AS second_id, CASE WHEN len(a.t) = 0 OR len(c.t) = 0 THEN '' "
    "ELSE array_to_string(list_sort(list_intersect(a.t, c.t)), ', ') END AS shared "
    "FROM b a JOIN b c ON a.booking_date = c.booking_date AND a.id < c.id AND a.s < c.e AND a.e > c.s "
    "AND (len(a.t) = 0 OR len(c.t) = 0 OR len(list_intersect(a.t, c.t)) > 0)")
