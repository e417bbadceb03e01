"""Property tests: column functions against direct Python statements of their rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions.network import ip_to_number, url_host


def py_tokens(line: str) -> list[str]:
    stripped = line.rstrip(" ")
    if line and not stripped:
        return []
    return stripped.split(" ")


def py_host(url: str) -> str | None:
    m = re.match(r"[A-Za-z][A-Za-z0-9+.\-]*://", url)
    if not m:
        return None
    rest = url[m.end():]
    end = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    authority = rest[:end]
    if "@" in authority:
        authority = authority[authority.rfind("@") + 1:]
    host = authority.split(":", 1)[0]
    return host or None


def py_ip(text: str) -> int | None:
    parts = text.split(".")
    if len(parts) != 4 or not all(re.fullmatch(r"[0-9]{1,3}", p) for p in parts):
        return None
    nums = [int(p) for p in parts]
    if any(n > 255 for n in nums):
        return None
    return nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]


def pieces(options, max_size):
    return st.lists(st.sampled_from(options), max_size=max_size).map("".join)


line_text = pieces(list("ab Z\t\r,.é") + ["e\u0301", "词", "  "], 20)
url_text = pieces(list("hH:/?#@._-x1 %") + ["http://", "https://", "s3+x://"], 25)
ip_text = st.one_of(
    st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t))),
    st.text(alphabet=st.sampled_from(list("0123456789. -:ab")), max_size=16),
)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(url_text, min_size=1, max_size=30))
def test_url_host_follows_the_rule(spark, urls):
    assert _apply(spark, urls, url_host) == [py_host(u) for u in urls]


@settings(max_examples=20, deadline=None)
@given(st.lists(ip_text, min_size=1, max_size=30))
def test_ip_numbers_follow_the_rule(spark, texts):
    assert _apply(spark, texts, ip_to_number) == [py_ip(t) for t in texts]


def _real(y, mo, d, h, mi, s):
    from datetime import datetime
    try:
        return datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def py_cn_time(text: str):
    m = re.fullmatch(r"([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([0-9]{2}):([0-9]{2}):([0-9]{2})", text)
    return _real(*map(int, m.groups())) if m else None


def py_compact_time(text: str):
    m = re.fullmatch(r"([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})", text)
    return _real(*map(int, m.groups())) if m else None


def py_iso_time(text: str):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", text)
    return _real(*map(int, m.groups())) if m else None


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
cn_time = st.one_of(
    st.tuples(st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["星期一", "", "x,y"]),
              two, two, two).map(lambda t: f"{t[0]}年{t[1]}月{t[2]}日,{t[3]},{t[4]}:{t[5]}:{t[6]}"),
    pieces(list("2026年3月2日,:0 ") + ["星期一"], 12),
)
compact_time = st.one_of(
    st.tuples(st.integers(1999, 2030), two, two, two, two, two).map(lambda t: "".join(map(str, t))),
    pieces(list("0123456789 "), 15),
)
iso_time = st.one_of(
    st.tuples(st.integers(1999, 2030), two, two, two, two, two).map(
        lambda t: f"{t[0]}-{t[1]}-{t[2]} {t[3]}:{t[4]}:{t[5]}"),
    pieces(list("2026-03-02 10:00"), 19),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(cn_time, min_size=1, max_size=25), st.lists(compact_time, min_size=1, max_size=25),
       st.lists(iso_time, min_size=1, max_size=25))
def test_time_parsers_follow_the_rules(spark, cn, compact, iso):
    from logweave.functions.times import parse_cn_log_time, parse_compact_time, parse_iso_time
    assert _apply(spark, cn, parse_cn_log_time) == [py_cn_time(t) for t in cn]
    assert _apply(spark, compact, parse_compact_time) == [py_compact_time(t) for t in compact]
    assert _apply(spark, iso, parse_iso_time) == [py_iso_time(t) for t in iso]


def py_click(value: str):
    import json
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    uid, et, cc, os_type = obj.get("uid"), obj.get("event_time"), obj.get("click_count"), obj.get("os_type")
    if not isinstance(uid, str) or not uid:
        return None
    if isinstance(et, str) and re.fullmatch(r"-?[0-9]{1,18}", et):
        ms = int(et)
    elif isinstance(et, (int, float)) and not isinstance(et, bool) and float(et).is_integer():
        ms = int(et)
    else:
        return None
    if isinstance(cc, (int, float)) and not isinstance(cc, bool):
        count = float(cc)
    elif isinstance(cc, str):
        try:
            count = float(cc.strip())
        except ValueError:
            return None
    else:
        return None
    return (uid, ms, os_type if isinstance(os_type, str) else None, count)


click_value = st.one_of(
    st.fixed_dictionaries(
        {"uid": st.sampled_from(["u1", "", 7]), "event_time": st.sampled_from(["1772410030258", 1772410030258, "17x", 1.5]),
         "click_count": st.sampled_from([6.0, 6, "6", "6.5", "x", None, True])},
        optional={"os_type": st.sampled_from(["Android", None, 3])}).map(__import__("json").dumps),
    st.sampled_from(['{"uid":"u1"', "[1, 2]", "null", '"text"', "{}"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(click_value, min_size=1, max_size=25))
def test_click_fields_follow_the_rule(spark, values):
    from logweave.functions.events import click_fields
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    f = click_fields(F.col("v"))
    rows = df.select("i", f["good"].alias("good"), f["uid"].alias("uid"),
                     F.unix_millis(f["event_ts"]).alias("ms"), f["os_type"].alias("os"),
                     f["click_count"].alias("cc")).orderBy("i").collect()
    got = [(r.uid, r.ms, r.os, r.cc) if r.good else None for r in rows]
    assert got == [py_click(v) for v in values]
