"""Reservation analytics on Spark.

Cleans stored room and resource bookings, validates booking requests,
finds interval clashes, admits requests first come, first served, and
builds timeline, listing and confirmation tables.  Every job is a
DataFrame-to-DataFrame function; the ``plans`` package wires them to
Parquet tables in a folder.
"""

__all__ = ["schemas", "policy"]
