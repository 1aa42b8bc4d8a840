"""Time normalization on generated text, against a plain-Python statement of
the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotwise.functions.times import normalize_time, strict_hours, strict_seconds

_WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0        　"


def model(v):
    if v is None:
        return None
    s = v.strip(_WS).replace(".", ":")
    if "days" in s:
        s = s.split()[-1] if s.split() else ""
    if re.fullmatch(r"[0-9]{1,2}:[0-9]{1,2}", s):
        h, m = s.split(":")
        return f"{int(h):02d}:{int(m):02d}:00"
    m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", s)
    if m and int(m.group(1)) <= 23:
        return f"{int(m.group(1)):02d}:{m.group(2)}:{m.group(3)}"
    m = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]) ?([AaPp][Mm])", s)
    if m and 1 <= int(m.group(1)) <= 12:
        h = int(m.group(1)) % 12 + (12 if m.group(3).lower() == "pm" else 0)
        return f"{h:02d}:{m.group(2)}:00"
    m = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([0-9]{2}:[0-9]{2}:[0-9]{2})", s)
    if m:
        return m.group(1)
    return s


digits = st.integers(0, 99).map(str)
pad = st.sampled_from(["", " ", "  ", "\t", "　", "\xa0"])
shapes = st.one_of(
    st.builds(lambda h, m: f"{h}:{m}", digits, digits),
    st.builds(lambda h, m: f"{h}.{m}", digits, digits),
    st.builds(lambda h, m, s: f"{h}:{int(m):02d}:{int(s):02d}", st.integers(0, 30), st.integers(0, 70), st.integers(0, 70)),
    st.builds(lambda h, m, ap: f"{h}:{int(m):02d} {ap}", st.integers(0, 14), st.integers(0, 59),
              st.sampled_from(["AM", "PM", "am", "pm", "Pm"])),
    st.builds(lambda d, h, m: f"{d} days {h:02d}:{m:02d}:00", st.integers(0, 2), st.integers(0, 25), st.integers(0, 59)),
    st.builds(lambda h, m: f"2026-01-05 {h:02d}:{m:02d}:00", st.integers(0, 25), st.integers(0, 59)),
    st.builds(lambda h, m: f"{h:02d}:{m:02d}:00.500", st.integers(0, 23), st.integers(0, 59)),
    st.sampled_from(["tbd", "ab:cd", "noon-ish", "", "24:00:00", "days", "9:30:00:00"]),
    st.text(alphabet="0123456789:. apmAPMdys", max_size=10),
)
values = st.lists(st.builds(lambda a, v, b: a + v + b, pad, shapes, pad), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values)
def test_normalize_time_follows_rules(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v string")
    got = df.select(normalize_time(F.col("v")).alias("t")).select(
        "t", strict_seconds(F.col("t")).alias("sec"), strict_hours(F.col("t")).alias("h")).collect()
    for v, row in zip(vals + [None], got):
        want = model(v)
        assert row["t"] == want, v
        strict = want is not None and re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", want)
        if strict:
            h, m, s = (int(x) for x in want.split(":"))
            assert row["sec"] == h * 3600 + m * 60 + s
            assert row["h"] == h + m / 60 + s / 3600
        else:
            assert row["sec"] is None and row["h"] is None
