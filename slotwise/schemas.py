"""Declared schemas of the booking tables.  Tables are always read with
these schemas, never inferred."""

from pyspark.sql import types as T

S = T.StringType()

ROOM_BOOKINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("booking_date", T.DateType()),
    T.StructField("start_time", S),
    T.StructField("end_time", S),
    T.StructField("conference_type", S),
    T.StructField("person_name", S),
    T.StructField("company_name", S),
    T.StructField("affiliation", S),
    T.StructField("email", S),
    T.StructField("booking_description", S),
    T.StructField("created_at", T.TimestampNTZType()),
])

RESOURCE_BOOKINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("booking_date", T.DateType()),
    T.StructField("start_time", S),
    T.StructField("end_time", S),
    T.StructField("resource_type", S),
    T.StructField("person_name", S),
    T.StructField("company_name", S),
    T.StructField("affiliation", S),
    T.StructField("email", S),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("payment_status", S),
    T.StructField("payment_id", S),
    T.StructField("payment_date", T.DateType()),
])

ROOM_REQUESTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampNTZType(), False),
    T.StructField("booking_date", T.DateType()),
    T.StructField("start_time", S),
    T.StructField("end_time", S),
    T.StructField("conference_type", S),
    T.StructField("person_name", S),
    T.StructField("company_name", S),
    T.StructField("affiliation", S),
    T.StructField("email", S),
    T.StructField("booking_description", S),
])

RESOURCE_REQUESTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampNTZType(), False),
    T.StructField("booking_date", T.DateType()),
    T.StructField("start_time", S),
    T.StructField("end_time", S),
    T.StructField("resources", T.ArrayType(S)),
    T.StructField("person_name", S),
    T.StructField("company_name", S),
    T.StructField("affiliation", S),
    T.StructField("email", S),
])

RESOURCE_CATALOG = T.StructType([
    T.StructField("ordinal", T.LongType(), False),
    T.StructField("resource", S),
    T.StructField("hourly_price", T.DecimalType(12, 2)),
    T.StructField("color", S),
])

ROOM_CATALOG = T.StructType([
    T.StructField("room", S, False),
    T.StructField("color", S),
])

NOTIFY_SETTINGS = T.StructType([
    T.StructField("scope", S, False),
    T.StructField("primary_contact", S),
    T.StructField("secondary_contact", S),
    T.StructField("cc_emails", T.ArrayType(S)),
    T.StructField("payment_link", S),
])

TABLES = {
    "room_bookings": ROOM_BOOKINGS,
    "resource_bookings": RESOURCE_BOOKINGS,
    "room_requests": ROOM_REQUESTS,
    "resource_requests": RESOURCE_REQUESTS,
    "resource_catalog": RESOURCE_CATALOG,
    "room_catalog": ROOM_CATALOG,
    "notify_settings": NOTIFY_SETTINGS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
