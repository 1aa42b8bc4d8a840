"""Which stored bookings come from the same person.

People book under several spellings, addresses and companies.  Two bookings belong together
if they have the same email address, or the same name at the same company; and what
belongs together carries over, however long the chain.

Bookings are first reduced to the different combinations of address and person that occur,
so a person with very many bookings is one node of the graph, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import collapse_ws, email_ok, is_blank, strip_ws
from slotwise.operators.components import component_roots

# Nodes are numbered by scope and id: resource bookings first.
ROOM_NODES = 1 << 62


def _keyed(bookings: DataFrame, first_node: int) -> DataFrame:
    """Each booking's ``node`` with its keys ``mail`` and ``person``, and whether it has any (``known``)."""
    mail = F.lower(strip_ws(F.col("email")))
    # Whether names are blank is quickly told: most bookings are known without a look at their address.
    named = ~is_blank(F.col("person_name")) & ~is_blank(F.col("company_name"))
    # Neither part holds a line feed, so different pairs stay different.
    person = F.lower(F.concat(collapse_ws(F.col("person_name")), F.lit("\n"), collapse_ws(F.col("company_name"))))
    return bookings.select((F.col("id") + first_node).alias("node"), F.when(email_ok(mail), mail).alias("mail"),
                           F.when(named, person).alias("person"), (named | email_ok(mail)).alias("known"))


def _links(people: DataFrame, key: str) -> DataFrame:
    """Each combination linked to the first one with the same ``key``."""
    first = people.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("node").alias("first"))
    return people.join(first, key).select("node", "first")


def requesters(room_bookings: DataFrame, resource_bookings: DataFrame) -> DataFrame:
    """Every stored booking with its requester: ``scope``, ``id``, the requester's first booking
    (``first_scope``, ``first_id``: resources before rooms, then the smallest id) and the number
    of their ``bookings``.  A booking with neither a usable address nor a name and company is
    a requester of its own."""
    rows = _keyed(resource_bookings, 0).unionByName(_keyed(room_bookings, ROOM_NODES))
    people = (rows.where("known").groupBy("mail", "person").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("n"))
              .checkpoint())
    roots = component_roots(_links(people, "mail").unionByName(_links(people, "person")))
    rooted = people.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    totals = rooted.groupBy("root").agg(F.sum("n").alias("bookings"))
    found = rooted.join(totals, "root").select(F.col("mail").alias("_mail"), F.col("person").alias("_person"), "root",
                                               "bookings")
    named = rows.where("known").join(found, F.col("mail").eqNullSafe(F.col("_mail"))
                                   & F.col("person").eqNullSafe(F.col("_person")))
    alone = rows.where("NOT known").select("node", F.col("node").alias("root"), F.lit(1).cast("long").alias("bookings"))
    every = named.select("node", "root", "bookings").unionByName(alone)

    def scope(node: str) -> Column:
        return F.when(F.col(node) >= ROOM_NODES, "rooms").otherwise("resources")

    def own_id(node: str) -> Column:
        return F.col(node) - F.when(F.col(node) >= ROOM_NODES, F.lit(ROOM_NODES)).otherwise(0)

    return every.select(scope("node").alias("scope"), own_id("node").alias("id"), scope("root").alias("first_scope"),
                        own_id("root").alias("first_id"), "bookings")
