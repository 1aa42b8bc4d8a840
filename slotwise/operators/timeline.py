"""Day-by-time timelines of stored bookings, as tables of bars.

The resource timeline gives one bar per booking and known resource token in
an eleven-day window; the bars of a day share one width and are centred on
the day's midnight.  The room timeline gives one bar per booking in a
four-week window.  Each has a one-row status saying why it is empty, or how
much it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import collapse_ws, display_description, strip_ws
from slotwise.functions.tokens import text_pieces, text_tokens
from slotwise.operators.catalog import canonical_resources
from slotwise.operators.cleaning import duration_hours, in_window, parsable, with_parsed_times
from slotwise.operators.ordering import with_positions
from slotwise.policy import DEFAULT_COLOR, RESOURCES, ROOMS
from slotwise.session import checkpoint_dir

DAY_MS = 86_400_000
MIN_WIDTH_MS = 216_000
MAX_WIDTH_MS = 30_239_999   # DAY * 0.35, truncated in double precision
BAR_SHARE = 0.60            # share of a day the busiest day's bars fill
GAP = 1.08                  # spacing between neighbouring bars, in widths


def selection_tokens(selection: list[str] | None) -> Column:
    """Selected names as stripped, lower-cased tokens."""
    items = [F.lit(s).cast("string") for s in (selection or [])]
    arr = F.array(*items).cast("array<string>") if items else F.array().cast("array<string>")
    return F.transform(arr, lambda x: F.lower(strip_ws(x)))


def filter_any_resource(bookings: DataFrame, selection: list[str] | None) -> DataFrame:
    """Bookings whose token set holds any selected name, by whole token,
    ignoring case and surrounding whitespace.  An empty selection keeps none."""
    if not selection:
        return bookings.limit(0)
    toks = text_tokens(F.col("resource_type"))
    return bookings.where(F.arrays_overlap(toks, selection_tokens(selection)) == F.lit(True))


def _window_bounds(as_of: dt.date | None, back: int, ahead: int) -> tuple[Column, Column]:
    a = F.lit(as_of).cast("date")
    return (F.date_sub(a, back).cast("timestamp_ntz"), F.date_add(a, ahead).cast("timestamp_ntz"))


def known_bars(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each resource of the parsed bookings that the catalog knows, with its catalog name."""
    pieces = parsed.select("id", "booking_date", "start_h", "end_h",
                           F.posexplode(text_pieces(F.col("resource_type"))).alias("pos", "token"))
    return canonical_resources(pieces, catalog, keep=["booking_date", "start_h", "end_h"])


def resource_bars(bookings: DataFrame, catalog: DataFrame, as_of: dt.date | None,
                  selection: list[str] | None) -> DataFrame:
    """Unpositioned bars: id, pos, booking_date, resource, ordinal, start_h,
    end_h, dur_h, color."""
    pol = RESOURCES
    s = filter_any_resource(bookings, selection)
    w = parsable(with_parsed_times(s)).where(
        in_window(F.col("booking_date"), as_of, pol.window_back_days, pol.window_ahead_days))
    return known_bars(w, catalog).select("id", "pos", "booking_date", "resource", "ordinal", "start_h", "end_h",
                        duration_hours(F.col("start_h"), F.col("end_h")).alias("dur_h"),
                        F.coalesce(F.col("color"), F.lit(DEFAULT_COLOR)).alias("color"))


def width_ms(peak: Column) -> Column:
    raw = F.floor(F.lit(float(DAY_MS)) * (F.lit(BAR_SHARE) / peak.cast("double")))
    return F.least(F.greatest(raw, F.lit(MIN_WIDTH_MS)), F.lit(MAX_WIDTH_MS)).cast("long")


def position_bars(bars: DataFrame) -> DataFrame:
    """Add slot_idx, n_day, width_ms, offset_days and x_pos.

    slot_idx numbers a day's bars from 0 by (start_h, id, pos).  All bars are put in
    order once, by ranges, and a day's first place is taken off, so no task holds a whole
    day, however many bars it has or start at the same time.
    """
    checkpoint_dir(bars.sparkSession)
    # Ordering looks at its input twice; the bars are few beside the bookings that are scanned for them.
    placed = with_positions(bars.checkpoint(), [F.col(c) for c in ("booking_date", "start_h", "id", "pos")], "_place")
    days = placed.groupBy("booking_date").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("n_day"))
    peak = days.agg(F.greatest(F.max("n_day"), F.lit(1)).alias("_peak"))
    ranked = placed.join(days, "booking_date").crossJoin(F.broadcast(peak))  # a single row
    wid = width_ms(F.col("_peak"))
    slot = (F.col("_place") - F.col("_first")).cast("int")
    offset = ((slot - (F.col("n_day") - F.lit(1)) / F.lit(2.0))
              * ((wid / F.lit(float(DAY_MS))) * F.lit(GAP)))
    micros = F.round(offset * F.lit(86_400_000_000.0)).cast("long")
    return (ranked.withColumn("slot_idx", slot)
            .withColumn("width_ms", wid)
            .withColumn("offset_days", offset)
            .withColumn("x_pos", F.timestamp_add("MICROSECOND", micros,
                                                 F.col("booking_date").cast("timestamp_ntz")))
            .drop("_place", "_first", "_peak"))


def resource_timeline(bookings: DataFrame, catalog: DataFrame, as_of: dt.date | None,
                      selection: list[str] | None) -> DataFrame:
    bars = position_bars(resource_bars(bookings, catalog, as_of, selection))
    return bars.select("id", "pos", "booking_date", "resource", "start_h", "end_h", "dur_h",
                       "slot_idx", "width_ms", "offset_days", "x_pos", "color")


def bars_per_day(bars: DataFrame) -> DataFrame:
    return bars.groupBy("booking_date").agg(F.count(F.lit(1)).alias("bars"))


def peak_bars(bars: DataFrame) -> DataFrame:
    return bars_per_day(bars).agg(
        F.greatest(F.coalesce(F.max("bars"), F.lit(0)), F.lit(1)).cast("long").alias("peak"))


def resource_series(positioned: DataFrame) -> DataFrame:
    """One row per canonical resource with bars: its bars sorted by
    (booking_date, slot_idx)."""
    bar = F.struct("booking_date", "slot_idx", "id", "pos")
    return (positioned.groupBy("ordinal", "resource")
            .agg(F.sort_array(F.collect_list(bar)).alias("bars")))


def _status(s_rows: DataFrame, as_of: dt.date | None, back: int, ahead: int,
            bars: DataFrame | None) -> DataFrame:
    """Status of a timeline from the kept bookings (after with_parsed_times)
    and, for resources, its bars."""
    ok_parse = (F.col("booking_date").isNotNull() & F.col("start_h").isNotNull()
                & F.col("end_h").isNotNull())
    in_win = ok_parse & in_window(F.col("booking_date"), as_of, back, ahead)
    rows = s_rows.select(F.lit(1).alias("_s"), ok_parse.alias("_p"), in_win.alias("_w"),
                         (ok_parse & (F.col("end_h") <= F.col("start_h"))).alias("_inv"),
                         F.when(ok_parse, F.col("booking_date")).alias("_d"),
                         F.lit(0).alias("_bar"))
    if bars is not None:
        rows = rows.unionByName(bars.select(
            F.lit(0).alias("_s"), F.lit(False).alias("_p"), F.lit(False).alias("_w"),
            F.lit(False).alias("_inv"), F.lit(None).cast("date").alias("_d"), F.lit(1).alias("_bar")))
    agg = rows.agg(F.sum("_s").alias("n_s"), F.count_if("_p").alias("n_p"),
                   F.count_if("_w").alias("n_w"), F.count_if("_inv").alias("n_inv"),
                   F.min("_d").alias("min_d"), F.max("_d").alias("max_d"),
                   F.sum("_bar").alias("n_bars"))
    ws, we = _window_bounds(as_of, back, ahead)
    reason = (F.when(F.coalesce(F.col("n_s"), F.lit(0)) == 0, F.lit("empty_df"))
              .when(F.col("n_p") == 0, F.lit("all_rows_unparsable"))
              .when(F.lit(as_of).isNull(), F.lit("invalid_window"))
              .when(F.col("n_w") == 0, F.lit("out_of_window")))
    if bars is not None:
        reason = reason.when(F.coalesce(F.col("n_bars"), F.lit(0)) == 0, F.lit("no_canonical_rows"))
    reason = reason.otherwise(F.lit("ok"))
    out = agg.select(reason.alias("reason"), "*")
    is_ok = F.col("reason") == "ok"
    is_out = F.col("reason") == "out_of_window"
    return out.select(
        "reason",
        F.when(is_ok, F.col("n_w")).cast("long").alias("rows_plotted"),
        F.when(is_ok, F.col("n_inv")).cast("long").alias("invalid_durations"),
        F.when(is_out, ws).alias("window_start"),
        F.when(is_out, we).alias("window_end"),
        F.when(is_out, F.col("min_d")).alias("min_date"),
        F.when(is_out, F.col("max_d")).alias("max_date"))


def resource_timeline_status(bookings: DataFrame, catalog: DataFrame, as_of: dt.date | None,
                             selection: list[str] | None) -> DataFrame:
    s = with_parsed_times(filter_any_resource(bookings, selection))
    bars = resource_bars(bookings, catalog, as_of, selection)
    return _status(s, as_of, RESOURCES.window_back_days, RESOURCES.window_ahead_days, bars)


def room_timeline_status(bookings: DataFrame, as_of: dt.date | None) -> DataFrame:
    return _status(with_parsed_times(bookings), as_of, ROOMS.window_back_days,
                   ROOMS.window_ahead_days, None)


def room_timeline(bookings: DataFrame, room_catalog: DataFrame, as_of: dt.date | None) -> DataFrame:
    """One bar per parsable room booking in the window, with room colour,
    legend flag and cleaned description."""
    pol = ROOMS
    w = parsable(with_parsed_times(bookings)).where(
        in_window(F.col("booking_date"), as_of, pol.window_back_days, pol.window_ahead_days))
    # First booking per room value (null rooms form one group): a partial
    # aggregate, so a busy room is combined map-side rather than in one task.
    first = (w.groupBy("conference_type")
             .agg(F.min(F.struct("booking_date", "start_h", "id")).alias("_first"))
             .select(F.col("_first.id").alias("_first_id")))
    cat = room_catalog.select(F.col("room").alias("_room"), F.col("color").alias("_color"))
    j = (w.join(cat, w["conference_type"] == cat["_room"], "left")
         .join(first, w["id"] == first["_first_id"], "left"))
    desc = collapse_ws(F.col("booking_description"))
    return j.select(
        "id", "booking_date", F.col("conference_type").alias("room"), "start_h", "end_h",
        duration_hours(F.col("start_h"), F.col("end_h")).alias("dur_h"),
        F.coalesce(F.col("_color"), F.lit(DEFAULT_COLOR)).alias("color"),
        F.col("_first_id").isNotNull().alias("first_in_room"),
        display_description(desc).alias("description"))
