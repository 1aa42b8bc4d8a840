"""DuckDB statements of what the stored-booking jobs return.

Each constant is one query over the tables registered as views under their
own names; defaults (reporting date, selection, lookup day) match those of
the jobs in ``slotwise.plans``.
"""

from __future__ import annotations

from slotwise.plans import sqlparts as S
from slotwise.plans.common import AS_OF, LOOKUP_DAY, LOOKUP_ROOM, OUTBOX_SINCE

_BOTH = ("WITH " + S.parsed("room_bookings", "pr") + ", " + S.parsed("resource_bookings", "ps") + ", "
         "p AS (SELECT 'rooms' AS scope, id, booking_date, created_at, start_text, end_text, start_h, end_h, "
         "start_sec, end_sec FROM pr UNION ALL SELECT 'resources', id, booking_date, created_at, start_text, "
         "end_text, start_h, end_h, start_sec, end_sec FROM ps) ")

_PARSABLE = "booking_date IS NOT NULL AND start_h IS NOT NULL AND end_h IS NOT NULL"

NORMALIZE_TIMES_SQL = _BOTH + "SELECT scope, id, start_text, end_text FROM p"

FRACTIONAL_HOURS_SQL = _BOTH + "SELECT scope, id, start_h, end_h FROM p"

DROP_UNPARSABLE_SQL = _BOTH + f"SELECT scope, id, booking_date, start_h, end_h FROM p WHERE {_PARSABLE}"

BOOKING_DURATIONS_SQL = (_BOTH + "SELECT scope, id, CASE WHEN end_h - start_h > 0 THEN end_h - start_h "
                         f"ELSE 0.25 END AS dur_h FROM p WHERE {_PARSABLE}")

BOOKING_INTERVALS_SQL = (_BOTH + "SELECT scope, id, CAST(booking_date AS TIMESTAMP) + to_seconds(start_sec) "
                         "AS start_at, CAST(booking_date AS TIMESTAMP) + to_seconds(end_sec) AS end_at FROM p")

LOCAL_CREATED_AT_SQL = _BOTH + f"SELECT scope, id, {S.local_time('created_at')} AS created_at_local FROM p"

NORMALIZE_DATES_SQL = (_BOTH + "SELECT scope, id, strftime(booking_date, '%Y-%m-%d') AS date_text, "
                       f"strftime({S.local_time('created_at')}, '%Y-%m-%d %H:%M:%S') AS created_text FROM p")

ROLLING_WINDOW_SQL = (
    f"SELECT 'rooms' AS scope, id FROM room_bookings WHERE booking_date >= DATE '{AS_OF}' - 7 "
    f"AND booking_date < DATE '{AS_OF}' + 21 UNION ALL "
    f"SELECT 'resources', id FROM resource_bookings WHERE booking_date >= DATE '{AS_OF}' - 1 "
    f"AND booking_date < DATE '{AS_OF}' + 10")

INVALID_DURATIONS_SQL = (_BOTH + "SELECT s.scope, CAST(count(p.id) AS BIGINT) AS invalid_durations "
                         "FROM (VALUES ('rooms'), ('resources')) s(scope) LEFT JOIN p ON p.scope = s.scope "
                         f"AND {_PARSABLE} AND end_h <= start_h GROUP BY s.scope")

DATE_RANGE_SQL = (_BOTH + "SELECT s.scope, min(p.booking_date) AS min_date, max(p.booking_date) AS max_date "
                  "FROM (VALUES ('rooms'), ('resources')) s(scope) LEFT JOIN p ON p.scope = s.scope "
                  f"AND {_PARSABLE} GROUP BY s.scope")

TABLE_FINGERPRINT_SQL = (
    "SELECT 'rooms' AS scope, CAST(count(*) AS BIGINT) AS row_count, max(created_at) AS max_created_at "
    "FROM room_bookings UNION ALL SELECT 'resources', CAST(count(*) AS BIGINT), max(created_at) "
    "FROM resource_bookings")

CHRONOLOGICAL_ORDER_SQL = (_BOTH + "SELECT scope, id, CAST(row_number() OVER (PARTITION BY scope ORDER BY "
                           "booking_date NULLS FIRST, start_sec NULLS FIRST, id) AS BIGINT) AS position FROM p")

DAY_LOOKUP_SQL = (
    f"SELECT 'rooms' AS scope, id FROM room_bookings WHERE booking_date = DATE '{LOOKUP_DAY}' "
    f"AND lower(conference_type) = lower('{LOOKUP_ROOM}') UNION ALL "
    f"SELECT 'resources', id FROM resource_bookings WHERE booking_date = DATE '{LOOKUP_DAY}'")

CLEAN_DESCRIPTIONS_SQL = (
    f"SELECT id, {S.collapse('booking_description')} AS cleaned, "
    f"CASE WHEN coalesce({S.collapse('booking_description')}, '') = '' THEN 'N/A' "
    f"ELSE {S.collapse('booking_description')} END AS display FROM room_bookings")

TOKENIZE_RESOURCES_SQL = f"SELECT id, {S.text_tokens('resource_type')} AS tokens FROM resource_bookings"

EXPLODE_RESOURCES_SQL = (
    f"SELECT id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (SELECT id, "
    f"unnest({S.text_pieces('resource_type')}) AS token, "
    f"unnest(generate_series(1, len({S.text_pieces('resource_type')}))) AS pos FROM resource_bookings)")

_CATALOG = (
    f"cat AS (SELECT key, arg_max(name, ordinal) AS resource, max(ordinal) AS ordinal, "
    f"arg_max_null(hourly_price, ordinal) AS hourly_price, arg_max_null(color, ordinal) AS color FROM "
    f"(SELECT lower({S.strip('resource')}) AS key, {S.strip('resource')} AS name, ordinal, hourly_price, color "
    f"FROM resource_catalog WHERE resource IS NOT NULL) GROUP BY key)")

_PIECES = (f"pieces AS (SELECT id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (SELECT id, "
           f"unnest({S.text_pieces('resource_type')}) AS token, "
           f"unnest(generate_series(1, len({S.text_pieces('resource_type')}))) AS pos FROM resource_bookings))")

CANONICAL_RESOURCES_SQL = (f"WITH {_CATALOG}, {_PIECES} SELECT id, pos, cat.resource, cat.ordinal "
                           f"FROM pieces JOIN cat ON lower(pieces.token) = cat.key")

RESOURCE_CATALOG_ATTRIBUTES_SQL = (
    f"WITH {_CATALOG}, {_PIECES} SELECT id, pos, cat.hourly_price, coalesce(cat.color, '{S.DEFAULT_COLOR}') "
    f"AS color FROM pieces JOIN cat ON lower(pieces.token) = cat.key")

ROOM_COLORS_SQL = (f"SELECT b.id, coalesce(c.color, '{S.DEFAULT_COLOR}') AS color FROM room_bookings b "
                   "LEFT JOIN room_catalog c ON b.conference_type = c.room")

UNKNOWN_RESOURCE_TOKENS_SQL = (
    f"WITH {_CATALOG}, toks AS (SELECT booking_date, unnest({S.text_tokens('resource_type')}) AS token "
    "FROM resource_bookings) SELECT token, CAST(count(*) AS BIGINT) AS bookings, min(booking_date) AS first_date, "
    "max(booking_date) AS last_date FROM toks WHERE token NOT IN (SELECT key FROM cat) GROUP BY token")

SCAN_ROOM_BOOKINGS_SQL = ("SELECT id, booking_date, start_time, end_time, conference_type, person_name, "
                          "company_name, affiliation, email, booking_description, created_at FROM room_bookings")

SCAN_RESOURCE_BOOKINGS_SQL = ("SELECT id, booking_date, start_time, end_time, resource_type, person_name, "
                              "company_name, affiliation, email, created_at, payment_status, payment_id, "
                              "payment_date FROM resource_bookings")

JSON_SNAPSHOT_SQL = SCAN_RESOURCE_BOOKINGS_SQL

TYPED_ROOM_BOOKINGS_SQL = (
    "WITH " + S.parsed("room_bookings") + " SELECT id, booking_date, start_sec, end_sec, conference_type AS room, "
    f"person_name, company_name, affiliation, email, {S.collapse('booking_description')} AS description, "
    f"created_at, {S.local_time('created_at')} AS created_at_local FROM p WHERE booking_date IS NOT NULL "
    "AND start_sec IS NOT NULL AND end_sec IS NOT NULL")

TYPED_RESOURCE_BOOKINGS_SQL = (
    "WITH " + S.parsed("resource_bookings") + " SELECT id, booking_date, start_sec, end_sec, "
    f"{S.text_tokens('resource_type')} AS tokens, resource_type, person_name, company_name, affiliation, email, "
    f"created_at, {S.local_time('created_at')} AS created_at_local, payment_status, payment_id, payment_date "
    "FROM p WHERE booking_date IS NOT NULL AND start_sec IS NOT NULL AND end_sec IS NOT NULL")

ROOM_LISTING_SQL = (
    "WITH " + S.parsed("room_bookings") + " SELECT booking_date, start_text AS start_time, end_text AS end_time, "
    "conference_type, person_name, company_name, affiliation, email, booking_description, "
    f"{S.local_time('created_at')} AS created_at_local FROM p")

_DEFAULT_SELECTION = "(SELECT arg_min(resource, ordinal) FROM resource_catalog)"
_SELECTED = (f"sel AS (SELECT lower({S.strip(_DEFAULT_SELECTION)}) AS token), "
             f"kept AS (SELECT * FROM resource_bookings WHERE list_contains({S.text_tokens('resource_type')}, "
             "(SELECT token FROM sel)))")

FILTER_ANY_RESOURCE_SQL = f"WITH {_SELECTED} SELECT id FROM kept"

RESOURCE_LISTING_SQL = (
    f"WITH {_SELECTED}, " + S.parsed("kept") + " SELECT booking_date, start_text AS start_time, "
    "end_text AS end_time, resource_type, person_name, company_name, affiliation, email, "
    f"{S.local_time('created_at')} AS created_at_local, payment_status, payment_id, payment_date FROM p")

_DATE_TEXT = S.e("strftime(booking_date, '%Y-%m-%d')")

_NOTIFY = ("n AS (SELECT primary_contact AS _p, secondary_contact AS _s, cc_emails AS _cc, payment_link AS _l "
           "FROM notify_settings WHERE scope = '{scope}')")

_ROOM_SUBJECT = (f"'Booking confirmation for ' || {S.e('conference_type')} || ' Conference Room on ' || "
                 f"{_DATE_TEXT}")
_RES_SUBJECT = f"'Booking confirmation for resource(s) on ' || {_DATE_TEXT}"

ROOM_CONFIRMATION_MESSAGES_SQL = (
    "WITH " + S.parsed("room_bookings") + ", " + _NOTIFY.format(scope="rooms") +
    f" SELECT id, {_ROOM_SUBJECT} AS subject, "
    f"'Hello ' || {S.e('person_name')} || ',' || chr(10) || chr(10) || 'Your booking for ' || "
    f"{S.e('conference_type')} || ' conference room has been confirmed.' || chr(10) || chr(10) || 'Date: ' || "
    f"{_DATE_TEXT} || ' (YYYY/MM/DD)' || chr(10) || 'From: ' || "
    f"{S.e('start_text')} || chr(10) || 'To: ' || {S.e('end_text')} || chr(10) || 'Company: ' || "
    f"{S.e('company_name')} || chr(10) || 'Affiliation: ' || {S.e('affiliation')} || chr(10) || "
    f"'Description: ' || CASE WHEN coalesce({S.collapse('booking_description')}, '') = '' THEN 'N/A' "
    f"ELSE {S.collapse('booking_description')} END || chr(10) || chr(10) || 'Thank you!' || chr(10) || "
    f"chr(10) || 'Primary Contact: ' || {S.e('_p')} || chr(10) || 'Secondary Contact: ' || {S.e('_s')} || "
    "chr(10) AS body FROM p LEFT JOIN n ON true")

RESOURCE_CONFIRMATION_MESSAGES_SQL = (
    "WITH " + S.parsed("resource_bookings") + ", " + _NOTIFY.format(scope="resources") +
    f" SELECT id, {_RES_SUBJECT} AS subject, "
    f"'Hello ' || {S.e('person_name')} || ',' || chr(10) || chr(10) || 'Your booking for resources has been "
    "confirmed (subject to the receipt of payment).' || chr(10) || chr(10) || 'Date: ' || "
    f"{_DATE_TEXT} || ' (YYYY/MM/DD)' || chr(10) || 'From: ' || "
    f"{S.e('start_text')} || chr(10) || 'To: ' || {S.e('end_text')} || chr(10) || 'Company: ' || "
    f"{S.e('company_name')} || chr(10) || 'Affiliation: ' || {S.e('affiliation')} || chr(10) || chr(10) || "
    f"'Resources Booked: ' || {S.e('resource_type')} || '.' || chr(10) || chr(10) || 'Thank you!' || "
    f"chr(10) || chr(10) || 'Primary Contact: ' || {S.e('_p')} || chr(10) || 'Secondary Contact: ' || "
    f"{S.e('_s')} || chr(10) || chr(10) || repeat('-', 60) || chr(10) || 'NOTE: To enable us process this "
    f"booking, please pay via: ' || {S.e('_l')} || ' (comment your name during payment) and share the "
    "payment reference.' || chr(10) AS body FROM p LEFT JOIN n ON true")

_OUTBOX_ONE = (
    "SELECT '{scope}' AS scope, b.id AS booking_id, b.email AS to_email, "
    "list_concat(CASE WHEN b.email IS NULL THEN []::VARCHAR[] ELSE [b.email] END, "
    "coalesce(n.cc_emails, []::VARCHAR[])) AS recipients, array_to_string(n.cc_emails, ', ') AS cc, "
    "{subject} AS subject FROM {table} b LEFT JOIN notify_settings n ON n.scope = '{scope}' "
    f"WHERE b.created_at >= TIMESTAMP '{OUTBOX_SINCE}'")

CONFIRMATION_OUTBOX_SQL = (
    _OUTBOX_ONE.format(scope="rooms", table="room_bookings", subject=_ROOM_SUBJECT) + " UNION ALL " +
    _OUTBOX_ONE.format(scope="resources", table="resource_bookings", subject=_RES_SUBJECT))

CREATE_BOOKING_TABLES_SQL = (
    "SELECT * FROM (VALUES "
    "('room_bookings', 'id', 'bigint', false), ('room_bookings', 'booking_date', 'date', true), "
    "('room_bookings', 'start_time', 'string', false), ('room_bookings', 'end_time', 'string', false), "
    "('room_bookings', 'conference_type', 'string', false), ('room_bookings', 'person_name', 'string', false), "
    "('room_bookings', 'company_name', 'string', false), ('room_bookings', 'affiliation', 'string', false), "
    "('room_bookings', 'email', 'string', false), ('room_bookings', 'booking_description', 'string', false), "
    "('room_bookings', 'created_at', 'timestamp_ntz', false), "
    "('resource_bookings', 'id', 'bigint', false), ('resource_bookings', 'booking_date', 'date', true), "
    "('resource_bookings', 'start_time', 'string', false), ('resource_bookings', 'end_time', 'string', false), "
    "('resource_bookings', 'resource_type', 'string', false), "
    "('resource_bookings', 'person_name', 'string', false), "
    "('resource_bookings', 'company_name', 'string', false), "
    "('resource_bookings', 'affiliation', 'string', false), ('resource_bookings', 'email', 'string', false), "
    "('resource_bookings', 'created_at', 'timestamp_ntz', false), "
    "('resource_bookings', 'payment_status', 'string', false), "
    "('resource_bookings', 'payment_id', 'string', false), ('resource_bookings', 'payment_date', 'date', false)"
    ") t(table_name, column_name, data_type, is_partition)")
