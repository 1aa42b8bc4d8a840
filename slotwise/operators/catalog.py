"""Catalog lookups: canonical resource spelling, colours and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import strip_ws
from slotwise.functions.tokens import text_pieces, text_tokens
from slotwise.policy import DEFAULT_COLOR


def canonical_catalog(catalog: DataFrame) -> DataFrame:
    """One row per catalog key (stripped, lower-cased name); when several rows
    share a key the highest ordinal wins.  Columns: key, resource, ordinal,
    hourly_price, color."""
    keyed = (catalog.where(F.col("resource").isNotNull())
             .select(F.lower(strip_ws(F.col("resource"))).alias("key"),
                     F.struct(F.col("ordinal"), strip_ws(F.col("resource")).alias("resource"),
                              F.col("hourly_price"), F.col("color")).alias("row")))
    best = keyed.groupBy("key").agg(F.max("row").alias("row"))
    return best.select("key", "row.resource", "row.ordinal", "row.hourly_price", "row.color")


def explode_resources(bookings: DataFrame) -> DataFrame:
    """One row per stripped, non-empty piece of resource_type, case and
    repeats kept: id, pos, token."""
    return bookings.select("id", F.posexplode(text_pieces(F.col("resource_type"))).alias("pos", "token"))


def canonical_resources(pieces: DataFrame, catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep pieces whose lower-cased text is a catalog key, with the catalog's
    spelling: id, pos, resource, ordinal, hourly_price, color (raw), plus the
    piece columns named in ``keep``."""
    cat = canonical_catalog(catalog)
    return (pieces.join(cat, F.lower(pieces["token"]) == cat["key"])
            .select("id", "pos", *(keep or []), "resource", "ordinal", "hourly_price", "color"))


def resource_catalog_attributes(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    known = canonical_resources(explode_resources(bookings), catalog)
    return known.select("id", "pos", "hourly_price",
                        F.coalesce(F.col("color"), F.lit(DEFAULT_COLOR)).alias("color"))


def room_colors(room_bookings: DataFrame, room_catalog: DataFrame) -> DataFrame:
    """Colour of each booking's room by exact name, default red otherwise."""
    cat = room_catalog.select(F.col("room").alias("_room"), F.col("color").alias("_color"))
    j = room_bookings.join(cat, room_bookings["conference_type"] == cat["_room"], "left")
    return j.select("id", F.coalesce(F.col("_color"), F.lit(DEFAULT_COLOR)).alias("color"))


def unknown_resource_tokens(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tokens held by stored bookings that match no catalog key, with the
    number of bookings holding each and their first and last dates."""
    keys = canonical_catalog(catalog).select("key")
    toks = bookings.select("booking_date", F.explode(text_tokens(F.col("resource_type"))).alias("token"))
    unknown = toks.join(keys, toks["token"] == keys["key"], "left_anti")
    return unknown.groupBy("token").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"))
