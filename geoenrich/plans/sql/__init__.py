"""DuckDB SQL stating what several jobs return, used to test them.

Each ``.sql`` file here reads the tables as views named ``gcp_groups``, ``gcp_devices``,
``gcp_captures``, ``capture_uploads``, ``lookup_responses`` and ``report_areas``. Files that
need grid-to-WGS84 conversion contain ``{bng_wgs84}``, which :func:`load` replaces with the
conversion written in SQL (``bng_wgs84.sql``), independent of the Spark expressions.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENT = "{bng_wgs84}"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL text of ``name``.sql, with the conversion fragment spliced in where asked."""
    text = _read(name)
    if _FRAGMENT in text:
        fragment = "\n".join(line for line in _read("bng_wgs84").splitlines() if not line.startswith("--"))
        text = text.replace(_FRAGMENT, fragment)
    return text
