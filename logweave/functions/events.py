"""Column functions for JSON click messages.

Messages are parsed once into a VARIANT so that field types can be checked
exactly (a uid must be a JSON string, a click count a number or a string
holding one) without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
FIRST_MS, LAST_MS = -62135596800000, 253402300799999
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_of(field: Column) -> Column:
    return F.schema_of_variant(field)


def click_fields(value: Column) -> dict[str, Column]:
    """Typed fields of a click message and a ``good`` flag.

    A message is good when it is a JSON object, ``uid`` is a non-empty string,
    ``event_time`` is whole epoch milliseconds (a string of digits or an
    integral number) within the range of a timestamp, and ``click_count`` is a
    finite number or a string holding one in JSON's form.
    """
    v = F.try_parse_json(value)
    is_object = F.coalesce(_type_of(v).startswith("OBJECT"), F.lit(False))

    uid_f = _field(v, "uid")
    uid = F.when(_type_of(uid_f) == "STRING", F.try_variant_get(uid_f, "$", "string"))

    et_f = _field(v, "event_time")
    et_type = _type_of(et_f)
    et_text = F.try_variant_get(et_f, "$", "string")
    et_num = F.try_variant_get(et_f, "$", "decimal(38,6)")
    event_ms = (
        F.when((et_type == "STRING") & et_text.rlike(r"^-?[0-9]{1,18}\z"), et_text.try_cast("long"))
        .when(et_type.rlike(NUMERIC_TYPE) & (et_num == F.floor(et_num)), et_num.try_cast("long"))
    )

    event_ms = F.when(event_ms.between(FIRST_MS, LAST_MS), event_ms)

    cc_f = _field(v, "click_count")
    cc_type = _type_of(cc_f)
    click_count = (
        F.when(cc_type.rlike(NUMERIC_TYPE), F.try_variant_get(cc_f, "$", "double"))
        .when((cc_type == "STRING") & F.try_variant_get(cc_f, "$", "string").rlike(JSON_NUMBER),
              F.try_variant_get(cc_f, "$", "string").try_cast("double"))
    )
    click_count = F.when(F.abs(click_count) < float("inf"), click_count)

    os_f = _field(v, "os_type")
    os_type = F.when(_type_of(os_f) == "STRING", F.try_variant_get(os_f, "$", "string"))

    good = (is_object & uid.isNotNull() & (F.length(uid) > 0) & event_ms.isNotNull()
            & click_count.isNotNull())
    return {
        "good": F.coalesce(good, F.lit(False)),
        "uid": uid,
        "event_ts": F.timestamp_millis(event_ms),
        "os_type": os_type,
        "click_count": click_count,
    }


def click_json(uid: Column, event_ts: Column, os_type: Column, click_count: Column) -> Column:
    """Encode a click event as a JSON object with exactly four keys.

    ``event_time`` is written as a string of epoch-millisecond digits and a
    NULL ``os_type`` is written as JSON null rather than dropped.
    """
    payload = F.struct(
        uid.alias("uid"),
        F.unix_millis(event_ts).cast("string").alias("event_time"),
        os_type.alias("os_type"),
        click_count.alias("click_count"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})
