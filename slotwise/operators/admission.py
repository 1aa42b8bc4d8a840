"""First come, first served admission of booking requests.

Requests are decided one at a time in a given order: a valid request is
accepted unless it clashes with a stored booking or with an earlier
*accepted* request.  Rejected requests block nobody, so an anti-join against
all earlier requests would be wrong (if A blocks B and B would block C, C is
still accepted).

The sequential rule is the lexicographically first maximal independent set
of the clash graph in request order.  It is computed in steps:

1. requests failing validation, or clashing with a stored booking, are out;
2. of requests for the identical slot only the earliest stays a candidate;
3. a room's day, or a day of all resources, with up to some thousand candidates is one
   row, over which they are folded in order: each is taken unless it clashes with one taken
   before, so long chains of clashes cost nothing extra.  The steps below are for days with more;
4. such a day is decided in turns, first some hundred requests, then ever more: what clashes with a request accepted in
   an earlier turn is out, by a semi-join that builds no pairs.  By then a busy
   room or resource is taken for most of the day, so few of its requests are left;
5. the candidates of a turn are joined with each other on the clash rules
   (interval join), giving edges from the earlier to the later request;
6. each round accepts every undecided request with no undecided earlier
   neighbour, and rejects every later neighbour of those; both leave the
   graph, and the graph's lineage is cut with a checkpoint.

A request with no earlier undecided neighbour can no longer be blocked, and
a request next to an accepted earlier one is blocked in the sequential order
too, so each round is exact.  Requests with no clash at all are accepted in
the first round; the number of rounds follows the longest chain of
successive clashes, not the data size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.text import collapse_ws
from slotwise.functions.tokens import list_tokens, pack_list
from slotwise.operators.conflicts import clear_of_bookings
from slotwise.operators.intervals import build_keys, interval_join, overlapping, overlaps, probe_keys, token_set_join
from slotwise.operators.messages import append_outbox, outbox
from slotwise.operators.ordering import with_positions
from slotwise.operators.validation import validated
from slotwise.policy import Policy, VENUE_ZONE
from slotwise.session import checkpoint_dir, scratch_path
from slotwise.sources.appends import fixed_batch, highest_id, live_rows, on_days
from slotwise.sources.layout import append_partitioned

CONFLICT = "conflict"
FOLDED = 2_000           # candidates of a room's day, or a day of resources, that one row may hold
FIRST_TURN = 500         # requests of a date that are decided first
GROWTH = 4               # a later turn decides so many times as many as all before it


def arrival_order(df: DataFrame) -> Column:
    """Batch order: submission time, then id."""
    return F.struct(F.col("submitted_at"), F.col("id"))


def id_order(df: DataFrame) -> Column:
    """Stream order: id, the arrival sequence."""
    return F.struct(F.col("id"))


def _candidate_edges(cands: DataFrame, policy: Policy) -> DataFrame:
    """Edges (src, dst) between clashing candidates, src decided first."""
    base = cands.select("id", "_ord", "booking_date", "start_sec", "end_sec", "_key")
    a = base.select(*[F.col(c).alias(f"a{c}") for c in base.columns])
    b = base.select(*[F.col(c).alias(f"b{c}") for c in base.columns])
    if policy.scope == "rooms":
        p = interval_join(a, b, [("abooking_date", "bbooking_date"), ("a_key", "b_key")],
                          ("astart_sec", "aend_sec"), ("bstart_sec", "bend_sec"))
    else:
        p = token_set_join(a, b, [("abooking_date", "bbooking_date")], "a_key", "b_key",
                           ("astart_sec", "aend_sec"), ("bstart_sec", "bend_sec"))
    return (p.where(F.col("a_ord") < F.col("b_ord"))
            .select(F.col("aid").alias("src"), F.col("bid").alias("dst")))


def _settle(cands: DataFrame, policy: Policy) -> DataFrame:
    """Ids of candidates accepted in ``_ord`` order, from the clashes between all of them."""
    undecided = cands.select("id")
    edges = _candidate_edges(cands, policy).checkpoint()
    accepted = None
    while not edges.isEmpty():
        roots = undecided.join(edges.select(F.col("dst").alias("id")), "id", "left_anti")
        blocked = (edges.join(roots.select(F.col("id").alias("src")), "src", "left_semi")
                   .select(F.col("dst").alias("id")))
        accepted = roots if accepted is None else accepted.unionByName(roots)
        undecided = (undecided.join(roots, "id", "left_anti")
                     .join(blocked, "id", "left_anti")).checkpoint()
        edges = (edges.join(undecided.select(F.col("id").alias("src")), "src", "left_semi")
                 .join(undecided.select(F.col("id").alias("dst")), "dst", "left_semi")).checkpoint()
    # No clash is left among the undecided: every one of them is accepted.
    return undecided if accepted is None else accepted.unionByName(undecided)


def not_blocked(cands: DataFrame, accepted: DataFrame, policy: Policy) -> DataFrame:
    """Candidates that clash with no accepted request."""
    asked, taken = F.col("_key"), F.col("_key")
    if policy.scope == "resources":
        asked, taken = F.explode(probe_keys("_key")), F.explode(build_keys("_key"))
    a = cands.select("id", F.col("booking_date").alias("a_date"), asked.alias("a_key"),
                     F.col("start_sec").alias("a_s"), F.col("end_sec").alias("a_e"))
    b = accepted.select(F.col("booking_date").alias("b_date"), taken.alias("b_key"),
                        F.col("start_sec").alias("b_s"), F.col("end_sec").alias("b_e"))
    met = overlapping(a, b, [("a_date", "b_date"), ("a_key", "b_key")], ("a_s", "a_e"), ("b_s", "b_e"))
    return cands.join(met.select("id").distinct(), "id", "left_anti")


def _fold(cands: DataFrame, group: list[str]) -> DataFrame:
    """Candidates accepted in ``_ord`` order (id, booking_date, _ord), found in one row for each
    group.  Groups don't clash with each other."""
    def clash(a: Column, b: Column) -> Column:
        met = overlaps(a["start_sec"], a["end_sec"], b["start_sec"], b["end_sec"])
        if "_key" in group:
            return met
        return met & ((F.size(a["_key"]) == 0) | (F.size(b["_key"]) == 0) | F.arrays_overlap(a["_key"], b["_key"]))

    def decided(taken: Column, asked: Column) -> Column:
        return F.when(F.exists(taken, lambda t: clash(t, asked)), taken).otherwise(F.concat(taken, F.array(asked)))

    asked = F.array_sort(F.collect_list(F.struct("_ord", "id", "start_sec", "end_sec", "_key")))
    days = cands.groupBy(*group).agg(asked.alias("asked"))
    taken = F.aggregate("asked", F.filter("asked", lambda _: F.lit(False)), decided)
    won = days.select("booking_date", F.explode(F.transform(taken, lambda t: F.struct(t["id"], t["_ord"]))).alias("won"))
    return won.select("won.id", "booking_date", "won._ord")


def first_come_first_served(cands: DataFrame, policy: Policy, first_turn: int = FIRST_TURN,
                            folded: int = FOLDED) -> DataFrame:
    """Candidates accepted in ``_ord`` order: id, booking_date, _ord.  ``cands`` holds id,
    _ord, booking_date (never null), start_sec, end_sec and _key (lower-cased room, or
    token set).  Groups of up to ``folded`` candidates are folded, the rest is decided in turns."""
    checkpoint_dir(cands.sparkSession)
    group = ["booking_date", "_key"] if policy.scope == "rooms" else ["booking_date"]
    crowded = cands.groupBy(*group).count().where(F.col("count") > folded).drop("count").checkpoint()
    if crowded.isEmpty():
        return _fold(cands, group)
    few = _fold(cands.join(crowded, group, "left_anti"), group)
    return few.unionByName(_in_turns(cands.join(crowded, group, "left_semi"), policy, first_turn))


def _in_turns(cands: DataFrame, policy: Policy, first_turn: int) -> DataFrame:
    """Accepted candidates of dates with more than one row can hold."""
    columns = ["id", "booking_date", "_ord"]
    most = cands.groupBy("booking_date").count().agg(F.max("count")).first()[0] or 0
    if most <= first_turn:
        return cands.join(_settle(cands, policy), "id", "left_semi").select(*columns)
    placed = with_positions(cands, [F.col("booking_date"), F.col("_ord")], "_place")
    begin = placed.groupBy("booking_date").agg(F.min("_place").alias("_begin"))
    placed = placed.join(begin, "booking_date").withColumn("_place", F.col("_place") - F.col("_begin")).checkpoint()
    accepted, done, until = None, 0, first_turn
    while done < most:
        turn = placed.where((F.col("_place") >= done) & (F.col("_place") < until))
        if accepted is not None:
            turn = not_blocked(turn, accepted, policy).checkpoint()
        won = turn.join(_settle(turn, policy), "id", "left_semi")
        accepted = (won if accepted is None else accepted.unionByName(won)).checkpoint()
        done, until = until, until * (1 + GROWTH)
    return accepted.select(*columns)


def _key(policy: Policy) -> Column:
    if policy.scope == "rooms":
        return F.lower(F.col("conference_type"))
    # Sorted, so that equal sets compare equal; clash tests ignore order.
    return F.array_sort(list_tokens(F.col("resources")))


def accepted_in_order(valid: DataFrame, bookings: DataFrame, policy: Policy) -> DataFrame:
    """Valid requests accepted in ``_ord`` order (id, booking_date, _ord): those that clash neither
    with a stored booking nor with a request accepted before."""
    asked = valid.select("id", "_ord", "booking_date", "start_sec", "end_sec", _key(policy).alias("_key"))
    return first_come_first_served(slot_leaders(clear_of_bookings(asked, bookings, policy.scope)).checkpoint(), policy)


def slot_leaders(cands: DataFrame) -> DataFrame:
    """Of several candidates asking for the very same slot (date, room or
    resource set, start, end) only the earliest can ever be accepted: a
    later one clashes with it, or with whatever blocked it.  Keeping only
    the earliest (a partial aggregate) stops a popular slot from producing
    a clash edge for every pair of its requests.  ``_ord`` holds the id."""
    slot = ["booking_date", "_key", "start_sec", "end_sec"]
    return cands.groupBy(*slot).agg(F.min("_ord").alias("_ord")).withColumn("id", F.col("_ord.id"))


def _judged(requests: DataFrame, bookings: DataFrame, catalog: DataFrame, policy: Policy,
            order) -> tuple[DataFrame, DataFrame]:
    """Distinct requests with their order, times and failed rule, and those accepted (id, booking_date, _ord)."""
    checkpoint_dir(requests.sparkSession)
    v = validated(requests, catalog, policy).select(*requests.columns, "start_sec", "end_sec", "reason")
    # Reused by every later step: computed once.
    v = v.withColumn("_ord", order(v)).checkpoint()
    return v, accepted_in_order(v.where(F.col("reason").isNull()), bookings, policy)


def decide_valid(requests: DataFrame, bookings: DataFrame, catalog: DataFrame, policy: Policy,
                 order=arrival_order) -> DataFrame:
    """As ``decide``, but only requests that pass validation, with what they ask for and without the people
    behind them.  Copies of a request are compared by these few columns."""
    checkpoint_dir(requests.sparkSession)
    item = "conference_type" if policy.scope == "rooms" else "resources"
    v = validated(requests, catalog, policy, copies=True).where(F.col("reason").isNull())
    v = v.select("id", "booking_date", "start_sec", "end_sec", item, "reason", order(v).alias("_ord")).distinct().checkpoint()
    return _with_outcome(v, accepted_in_order(v, bookings, policy).select("id"))


def _with_outcome(judged: DataFrame, accepted: DataFrame) -> DataFrame:
    """``judged`` with ``accepted``, the final ``reason`` and what else the rows of ``accepted`` hold.
    Requests that fail a rule are done with, and are not sent to meet the accepted ones."""
    won = accepted.withColumn("accepted", F.lit(True))
    valid = (judged.where(F.col("reason").isNull()).join(won, "id", "left")
             .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
             .withColumn("reason", F.when(~F.col("accepted"), F.lit(CONFLICT))))
    failed = judged.where(F.col("reason").isNotNull()).withColumn("accepted", F.lit(False))
    return valid.unionByName(failed, allowMissingColumns=True)


def decide(requests: DataFrame, bookings: DataFrame, catalog: DataFrame, policy: Policy,
           order=arrival_order) -> DataFrame:
    """Decisions for distinct requests: id, accepted, reason, plus the
    order and request columns needed to store accepted ones."""
    judged, accepted = _judged(requests, bookings, catalog, policy, order)
    return _with_outcome(judged, accepted.select("id"))


def booking_ids(accepted: DataFrame, base_id: int) -> DataFrame:
    """booking_id for accepted requests: base_id + 1, + 2, ... following (booking_date, order)."""
    # Positions take two passes over their rows, so it is settled before who is accepted.  A file tells Spark
    # how few they are: a checkpoint would pass on an estimate, and whole requests would be sent to meet them.
    placed, path = accepted.select("id", "booking_date", "_ord"), scratch_path(accepted.sparkSession, "accepted")
    placed.write.parquet(path)
    ranked = with_positions(accepted.sparkSession.read.schema(placed.schema).parquet(path),
                            [F.col("booking_date").asc_nulls_first(), F.col("_ord")], "_pos")
    return ranked.select("id", (F.lit(base_id) + F.col("_pos") + 1).alias("booking_id"))


def max_id(df: DataFrame) -> int:
    row = df.agg(F.max("id").alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def admit(requests: DataFrame, bookings: DataFrame, catalog: DataFrame, policy: Policy,
          order=arrival_order, top: int | None = None) -> DataFrame:
    """Full decisions with booking ids above ``top`` (without it, above all of ``bookings``);
    see ``decisions_view`` for the published columns and ``accepted_bookings`` for rows to store."""
    judged, accepted = _judged(requests, bookings, catalog, policy, order)
    ids = booking_ids(accepted, max_id(bookings) if top is None else top)
    return _with_outcome(judged, ids)


def decisions_view(admitted: DataFrame) -> DataFrame:
    return admitted.select("id", "accepted", "reason", F.col("booking_id").cast("long"))


def created_at_utc(submitted: Column) -> Column:
    """Insertion time in UTC of a request submitted at venue wall time."""
    return F.convert_timezone(F.lit(VENUE_ZONE), F.lit("UTC"), submitted)


def accepted_bookings(admitted: DataFrame, policy: Policy, *more: Column) -> DataFrame:
    """Rows to append to the stored table, in its column order, then ``more`` columns of the request."""
    a = admitted.where("accepted")
    common = [F.col("booking_id").alias("id"), "booking_date", "start_time", "end_time"]
    people = ["person_name", "company_name", "affiliation", "email"]
    if policy.scope == "rooms":
        return a.select(*common, "conference_type", *people,
                        F.coalesce(collapse_ws(F.col("booking_description")), F.lit(""))
                        .alias("booking_description"),
                        created_at_utc(F.col("submitted_at")).alias("created_at"), *more)
    return a.select(*common, pack_list(F.col("resources")).alias("resource_type"), *people,
                    created_at_utc(F.col("submitted_at")).alias("created_at"),
                    F.lit(None).cast("string").alias("payment_status"),
                    F.lit(None).cast("string").alias("payment_id"),
                    F.lit(None).cast("date").alias("payment_date"), *more)


def store_admitted(admitted: DataFrame, policy: Policy, bookings_path: str, outbox_path: str,
                   notify: DataFrame) -> None:
    """Append the accepted bookings to the booking table at
    ``bookings_path`` (partitioned by booking_date) and queue one
    confirmation per accepted booking; rejected requests store nothing.
    ``admitted`` must be fixed (written or checkpointed).  What the tables hold
    already is left out, so a second call completes one that broke off."""
    name = "room_bookings" if policy.scope == "rooms" else "resource_bookings"
    rows = accepted_bookings(admitted, policy)
    lowest = append_partitioned(rows, bookings_path, schemas.TABLES[name])
    append_outbox(outbox(rows, notify, policy.scope, dt.datetime(1970, 1, 1)), outbox_path, lowest)


def admit_batch(requests: DataFrame, catalog: DataFrame, notify: DataFrame, policy: Policy,
                bookings_path: str, outbox_path: str, batch: str, order=arrival_order) -> DataFrame:
    """Decide a batch of requests against the booking table at ``bookings_path``,
    store the accepted ones there and queue their confirmations.

    The decisions are fixed under the batch's name before anything is stored: running
    a batch again returns the same decisions and stores what is missing."""
    spark = requests.sparkSession
    name = "room_bookings" if policy.scope == "rooms" else "resource_bookings"
    schema = schemas.TABLES[name]
    admitted = fixed_batch(
        spark, f"{bookings_path}.batches/{batch}",
        lambda: admit(requests, on_days(live_rows(spark, bookings_path, schema), requests), catalog, policy, order,
                      highest_id(spark, bookings_path, schema)), table=bookings_path, new_id="booking_id")
    store_admitted(admitted, policy, bookings_path, outbox_path, notify)
    return admitted
