"""How to read one answer of the remote grid-to-WGS84 conversion service.

An answer is good when the HTTP status is below 400, the body is a JSON object whose ``status``
is exactly the string ``ok``, and ``latitude`` and ``longitude`` are JSON numbers or strings
holding numbers, both finite once parsed. Everything else is a failure with a short reason.

The rule exists twice: as Spark columns, for judging recorded answers at table scale, and as a
plain Python function, for the live HTTP client running inside a task. Tests check that both
give the same verdict on every recorded body.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bng import is_finite

#: A decimal number, as JSON writes it or as a string may hold it.
NUMBER = r"^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"


def judge_answers(df: DataFrame, http_status: str = "http_status", body: str = "body") -> DataFrame:
    """Add ``ok``, ``latitude``, ``longitude`` and ``error`` for each recorded answer row.

    The body is parsed once into a struct column; the verdict is computed from that column in
    a second projection, so the JSON parser runs once per row.
    """
    # The parser stops after a first value. Within brackets and braces, text behind it is an error.
    listed = F.expr(f"try_parse_json(concat('[', `{body}`, ']'))")
    boxed = F.expr(f"try_parse_json(concat('{{\"v\":', `{body}`, '}}'))")
    parsed = df.withColumn("__j", F.when(F.col(http_status) < 400, listed))
    part = lambda name, kind="string": F.try_variant_get("__j", f"$[0]{name}", kind)
    whole = part("", "variant").isNotNull() & F.try_variant_get("__j", "$[1]", "variant").isNull() & boxed.isNotNull()
    parsed = parsed.withColumns({
        "__obj": F.coalesce(whole & F.schema_of_variant(part("", "variant")).startswith("OBJECT"), F.lit(False)),
        "__status": part(".status"), "__detail": part(".error"),
        "__lat": F.when(part(".latitude").rlike(NUMBER), part(".latitude").try_cast("double")),
        "__lon": F.when(part(".longitude").rlike(NUMBER), part(".longitude").try_cast("double")),
    })
    status, lat, lon = F.col("__status"), F.col("__lat"), F.col("__lon")
    position_ok = F.coalesce(is_finite(lat) & is_finite(lon), F.lit(False))
    code = F.col(http_status)
    error = (F.when(code >= 400, F.concat(F.lit("http status "), code.cast("string")))
             .when(~F.col("__obj"), F.lit("invalid json"))
             .when(status.isNull(), F.lit("no status"))
             .when(status != F.lit("ok"),
                   F.concat(F.lit("service status "), status,
                            F.coalesce(F.concat(F.lit(": "), F.col("__detail")), F.lit(""))))
             .when(~position_ok, F.lit("position not finite")))
    judged = parsed.withColumn("error", error)
    ok = F.col("error").isNull()
    return judged.withColumns({
        "ok": ok, "latitude": F.when(ok, F.col("__lat")), "longitude": F.when(ok, F.col("__lon")),
    }).drop("__j", "__obj", "__status", "__detail", "__lat", "__lon")


def _number(value: object) -> float:
    if isinstance(value, bool) or value is None:
        raise ValueError(f"not a number: {value!r}")
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and re.match(NUMBER, value):
        return float(value)
    raise ValueError(f"not a number: {value!r}")


def _distinct(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """An object's members; a repeated name makes it ambiguous, which is an error."""
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated name")
    return dict(pairs)


def judge_response(http_status: int, body: str) -> tuple[float | None, float | None, str | None]:
    """``(latitude, longitude, None)`` for a good answer, else ``(None, None, reason)``."""
    if http_status >= 400:
        return None, None, f"http status {http_status}"
    try:
        data = json.loads(body, parse_constant=_number, object_pairs_hook=_distinct)
    except ValueError:
        return None, None, "invalid json"
    if not isinstance(data, dict):
        return None, None, "invalid json"
    if not isinstance(data.get("status"), str):
        return None, None, "no status"
    if data["status"] != "ok":
        detail = data.get("error")
        suffix = f": {detail}" if isinstance(detail, str) else ""
        return None, None, f"service status {data['status']}{suffix}"
    try:
        lat = _number(data.get("latitude"))
        lon = _number(data.get("longitude"))
    except ValueError:
        return None, None, "position not finite"
    if not (math.isfinite(lat) and math.isfinite(lon)):
        return None, None, "position not finite"
    return lat, lon, None
