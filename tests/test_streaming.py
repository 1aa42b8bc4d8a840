"""Stream admission: batch cuts, restarts and replays do not change the
final decisions, which equal batch admission in id order."""

import os

import pytest
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators import admission as ad
from slotwise.plans.common import table
from slotwise.plans.streams import stream_admission
from slotwise.policy import RESOURCES, ROOMS
from slotwise.streaming import admission as stream


def _split_requests(spark, folder, out, parts, name="room_requests"):
    """Write the request table as ``parts`` files in id order, plus a late
    second copy of a few requests, as a stream of arrivals."""
    req = table(spark, folder, name)
    ids = [r[0] for r in req.select("id").distinct().orderBy("id").collect()]
    step = max(1, len(ids) // parts)
    for i in range(parts):
        lo, hi = ids[i * step], (ids[(i + 1) * step] if i < parts - 1 else ids[-1] + 1)
        (req.where((F.col("id") >= lo) & (F.col("id") < hi)).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(out, f"part{i:03d}")))
    req.where(F.col("id") < ids[5]).coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "part999"))


def _files(out):
    """One parquet file per part folder, in part order."""
    found = []
    for d in sorted(os.listdir(out)):
        part = os.path.join(out, d)
        found += [os.path.join(part, f) for f in sorted(os.listdir(part)) if f.endswith(".parquet")]
    return found


def _booking_table(spark, folder, name, scratch):
    path = os.path.join(scratch, name)
    table(spark, folder, name).repartition("booking_date").write.partitionBy("booking_date").parquet(path)
    return path


def test_stream_equals_batch_in_id_order(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    arrivals = os.path.join(scratch, "arrivals")
    _split_requests(spark, folder, arrivals, 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    state = os.path.join(scratch, "state")
    path = _booking_table(spark, folder, "room_bookings", scratch)
    # Deliver the files in two goes; the second run resumes from the checkpoint.
    files = _files(arrivals)
    for i, f in enumerate(files[:2]):
        os.symlink(f, os.path.join(inbox, f"arrival{i:03d}.parquet"))
    stream_admission(spark, folder, ROOMS, path, state=state, requests_dir=inbox, file_glob="*.parquet",
                     max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        os.symlink(f, os.path.join(inbox, f"arrival{i:03d}.parquet"))
    adm = stream_admission(spark, folder, ROOMS, path, state=state, requests_dir=inbox, file_glob="*.parquet",
                           max_files_per_trigger=1)
    streamed = {r["id"]: (r["accepted"], r["reason"]) for r in adm.decisions(spark).collect()}
    batch = ad.decisions_view(ad.admit(table(spark, folder, "room_requests"), table(spark, folder, "room_bookings"),
                                       table(spark, folder, "room_catalog"), ROOMS, order=ad.id_order)).collect()
    assert streamed == {r["id"]: (r["accepted"], r["reason"]) for r in batch}
    decided = adm.decisions(spark)
    assert decided.count() == decided.select("id").distinct().count()
    booked = adm.stored_bookings(spark)
    outbox = adm.outbox(spark)
    before, after = table(spark, folder, "room_bookings"), spark.read.schema(schemas.ROOM_BOOKINGS).parquet(path)
    assert after.count() == before.count() + booked.count()
    assert before.exceptAll(after.select(*before.columns)).isEmpty()
    assert booked.count() == decided.where("accepted").count() == outbox.count()
    assert booked.select("id").distinct().count() == booked.count()
    stored_top = table(spark, folder, "room_bookings").agg(F.max("id")).first()[0]
    assert booked.agg(F.min("id")).first()[0] > stored_top


def test_a_batch_that_broke_off_is_completed(spark, data_root, scratch, monkeypatch):
    """Once the write of the outbox fails after the bookings were stored; then the finished
    batch is replayed."""
    folder = f"{data_root}/sf0.001"
    path, state = _booking_table(spark, folder, "room_bookings", scratch), os.path.join(scratch, "state")
    real = stream.append_missing

    def failing(*args, **kwargs):
        raise OSError("made up for the test")

    monkeypatch.setattr(stream, "append_missing", failing)
    with pytest.raises(Exception):
        stream_admission(spark, folder, ROOMS, path, state=state)
    monkeypatch.setattr(stream, "append_missing", real)
    stored = spark.read.schema(schemas.ROOM_BOOKINGS).parquet(path).count()
    assert stored > table(spark, folder, "room_bookings").count()
    adm = stream_admission(spark, folder, ROOMS, path, state=state)
    found = [sorted(df.collect(), key=str) for df in (adm.decisions(spark), adm.stored_bookings(spark), adm.outbox(spark))]
    assert sum(r["accepted"] for r in found[0]) == len(found[1]) == len(found[2]) > 0
    adm.decide_batch(table(spark, folder, "room_requests"), 0)
    assert [sorted(df.collect(), key=str) for df in (adm.decisions(spark), adm.stored_bookings(spark), adm.outbox(spark))] == found
    assert spark.read.schema(schemas.ROOM_BOOKINGS).parquet(path).count() == stored


def test_resource_stream_equals_batch_in_id_order(spark, data_root, scratch):
    from slotwise.policy import RESOURCES
    folder = f"{data_root}/sf0.001"
    arrivals = os.path.join(scratch, "arrivals")
    _split_requests(spark, folder, arrivals, 3, "resource_requests")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for i, f in enumerate(_files(arrivals)):
        os.symlink(f, os.path.join(inbox, f"arrival{i:03d}.parquet"))
    path = _booking_table(spark, folder, "resource_bookings", scratch)
    adm = stream_admission(spark, folder, RESOURCES, path, state=os.path.join(scratch, "state"), requests_dir=inbox,
                           file_glob="*.parquet", max_files_per_trigger=1)
    streamed = {r["id"]: (r["accepted"], r["reason"]) for r in adm.decisions(spark).collect()}
    batch = ad.decisions_view(ad.admit(table(spark, folder, "resource_requests"),
                                       table(spark, folder, "resource_bookings"),
                                       table(spark, folder, "resource_catalog"), RESOURCES,
                                       order=ad.id_order)).collect()
    assert streamed == {r["id"]: (r["accepted"], r["reason"]) for r in batch}
    booked = adm.stored_bookings(spark)
    assert booked.where(F.col("payment_status").isNotNull()).count() == 0
    assert booked.count() == sum(1 for v in streamed.values() if v[0])


@pytest.mark.parametrize("policy", [ROOMS, RESOURCES], ids=lambda p: p.scope)
def test_requests_in_several_files_are_streamed(spark, data_root, scratch, policy):
    """The request table is a folder of files, not one file; requests of two dates."""
    several, kind = os.path.join(scratch, "tables"), policy.scope[:-1]
    for name in (f"{kind}_requests", f"{kind}_bookings", f"{kind}_catalog", "notify_settings"):
        rows = table(spark, f"{data_root}/sf0.001", name)
        if "booking_date" in rows.columns:
            rows = rows.where("booking_date BETWEEN '2026-03-16' AND '2026-03-17'")
        rows.repartition(3).write.parquet(os.path.join(several, f"{name}.parquet"))
    adm = stream_admission(spark, several, policy, _booking_table(spark, several, f"{kind}_bookings", scratch),
                           state=os.path.join(scratch, "state"))
    asked = table(spark, several, f"{kind}_requests").select("id").distinct()
    assert adm.decisions(spark).count() == asked.count() > 0
    assert adm.outbox(spark).count() == adm.decisions(spark).where("accepted").count() > 0
    assert adm.stored_bookings(spark).count() == adm.decisions(spark).where("accepted").count() > 0


def test_a_stream_looks_only_at_what_it_needs(spark, data_root, scratch, monkeypatch, capsys):
    """A batch is asked for its dates once, and bookings from before the stream are not read back."""
    asked, real = [], stream.on_days
    monkeypatch.setattr(stream, "on_days", lambda table, rows: asked.append(rows) or real(table, rows))
    folder = f"{data_root}/sf0.001"
    adm = stream_admission(spark, folder, ROOMS, _booking_table(spark, folder, "room_bookings", scratch))
    assert len(asked) == 2 and asked[0] is asked[1] and asked[0].columns == ["booking_date"]
    capsys.readouterr()
    adm.stored_bookings(spark).explain()
    top = table(spark, folder, "room_bookings").agg(F.max("id")).first()[0]
    assert f"GreaterThanOrEqual(id,{top + 1})" in capsys.readouterr().out


def test_confirmations_are_written_without_a_second_look_at_the_batch(spark, data_root, scratch, monkeypatch, capsys):
    """They only meet the settings: which request a booking is for comes along with it."""
    plans, real = [], stream.append_missing

    def append(rows, path, *args, **kwargs):
        if path.endswith("outbox"):
            capsys.readouterr()
            rows.explain()
            plans.append(capsys.readouterr().out)
        return real(rows, path, *args, **kwargs)

    monkeypatch.setattr(stream, "append_missing", append)
    folder = f"{data_root}/sf0.001"
    adm = stream_admission(spark, folder, ROOMS, _booking_table(spark, folder, "room_bookings", scratch))
    assert [p.count("FileScan") for p in plans] == [2]
    made = {(r["id"], r["booking_id"]) for r in adm.decisions(spark).where("accepted").collect()}
    assert {(r["request_id"], r["booking_id"]) for r in adm.outbox(spark).collect()} == made
