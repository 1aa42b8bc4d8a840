"""DuckDB statements of what the validation jobs return."""

from __future__ import annotations

from slotwise.plans import sqlparts as S
from slotwise.policy import FIELD_LIMIT, RESOURCES, ROOMS

_EMAIL = rf"{S.NOT_WS_AT}+@{S.NOT_WS_AT}+\.{S.NOT_WS_AT}+"


def _affs(policy) -> str:
    return ", ".join(f"'{a}'" for a in policy.affiliations)


def _checks(scope: str) -> str:
    """CTE ``v``: distinct requests with every rule column and the reason."""
    if scope == "rooms":
        table, item_missing, label = "room_requests", "(conference_type IS NULL OR conference_type = '')", "Conference Type"
        allowed = (f"(coalesce(conference_type IN (SELECT room FROM room_catalog), false) "
                   f"AND coalesce(affiliation IN ({_affs(ROOMS)}), false) "
                   f"AND (booking_description IS NULL OR length(booking_description) <= {ROOMS.description_limit}))")
        extra = ""
        notice, early = 0, "past"
        bad_items = ""
    else:
        table, item_missing, label = "resource_requests", "(resources IS NULL OR len(resources) = 0)", "Resource Type"
        allowed = (f"(resources IS NOT NULL AND len(resources) > 0 AND id NOT IN (SELECT id FROM bad) "
                   f"AND coalesce(affiliation IN ({_affs(RESOURCES)}), false))")
        extra = ", CASE WHEN ss IS NOT NULL AND es IS NOT NULL THEN ss < 32400 OR es > 64800 END AS outside_hours"
        notice, early = 18, "notice"
        bad_items = (", items AS (SELECT id, unnest(resources) AS item FROM r), bad AS (SELECT DISTINCT id FROM items "
                     "WHERE item IS NULL OR item NOT IN (SELECT resource FROM resource_catalog "
                     "WHERE resource IS NOT NULL))")
    missing = ", ".join([
        "CASE WHEN booking_date IS NULL THEN 'Booking Date' END",
        "CASE WHEN ss IS NULL THEN 'Start Time' END",
        "CASE WHEN es IS NULL THEN 'End Time' END",
        f"CASE WHEN {item_missing} THEN '{label}' END",
        f"CASE WHEN {S.blank('person_name')} THEN 'Person Name' END",
        f"CASE WHEN {S.blank('company_name')} THEN 'Company' END",
        f"CASE WHEN {S.blank('affiliation')} THEN 'Affiliation' END",
        f"CASE WHEN {S.blank('email')} THEN 'Email' END",
    ])
    hours = "WHEN outside_hours THEN 'hours' " if scope == "resources" else ""
    return (
        f"r AS (SELECT DISTINCT * FROM {table}){bad_items}, "
        f"c AS (SELECT *, {S.strict_seconds('start_time')} AS ss, {S.strict_seconds('end_time')} AS es FROM r), "
        f"k AS (SELECT *, list_filter([{missing}], lambda x: x IS NOT NULL) AS missing, "
        f"CAST(booking_date AS TIMESTAMP) + to_seconds(ss) < submitted_at + to_hours({notice}) AS too_soon, "
        f"es <= ss AS bad_order, "
        f"coalesce(length(email) > {FIELD_LIMIT}, false) AS email_too_long, "
        f"coalesce(length(person_name) > {FIELD_LIMIT}, false) AS person_too_long, "
        f"coalesce(length(company_name) > {FIELD_LIMIT}, false) AS company_too_long, "
        rf"coalesce(regexp_full_match(regexp_replace(email, '\n\z', ''), '{_EMAIL}'), false) AS email_ok, "
        f"{allowed} AS allowed{extra} FROM c), "
        f"v AS (SELECT *, CASE WHEN len(missing) > 0 THEN 'missing' WHEN too_soon THEN '{early}' {hours}"
        "WHEN bad_order THEN 'time_order' WHEN email_too_long THEN 'email_too_long' "
        "WHEN NOT email_ok THEN 'email_malformed' WHEN person_too_long THEN 'person_too_long' "
        "WHEN company_too_long THEN 'company_too_long' WHEN NOT allowed THEN 'not_allowed' END AS reason FROM k)")


def _both(columns: str) -> str:
    return (f"SELECT 'rooms' AS scope, {columns} FROM (WITH {_checks('rooms')} SELECT * FROM v) "
            f"UNION ALL SELECT 'resources' AS scope, {columns} FROM (WITH {_checks('resources')} SELECT * FROM v)")


VALIDATE_ROOM_REQUESTS_SQL = f"WITH {_checks('rooms')} SELECT id, reason, missing FROM v"
VALIDATE_RESOURCE_REQUESTS_SQL = f"WITH {_checks('resources')} SELECT id, reason, missing FROM v"
CHECK_REQUIRED_SQL = _both("id, missing")
CHECK_LEAD_TIME_SQL = _both("id, too_soon")
CHECK_TIME_ORDER_SQL = _both("id, bad_order")
CHECK_LENGTHS_SQL = _both("id, email_too_long, person_too_long, company_too_long")
CHECK_EMAIL_SQL = _both("id, email_ok")
CHECK_ALLOWED_VALUES_SQL = _both("id, allowed")
CHECK_OPENING_HOURS_SQL = f"WITH {_checks('resources')} SELECT id, outside_hours FROM v"
REJECTION_REASON_COUNTS_SQL = (
    f"SELECT scope, coalesce(reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS requests "
    f"FROM ({_both('id, reason')}) GROUP BY ALL")
PACK_RESOURCES_SQL = ("SELECT DISTINCT id, array_to_string(resources, ', ') AS resource_type "
                      "FROM resource_requests")
