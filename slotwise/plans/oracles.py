"""DuckDB SQL stating what the jobs return, keyed by job name, over the
tables registered as views under their own names."""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    from slotwise.plans import bookings_sql
    for mod in (bookings_sql,) + tuple(_optional()):
        for key in dir(mod):
            if key.endswith("_SQL") and not key.startswith("_"):
                out[key[:-4].lower()] = getattr(mod, key)
    return out


def _optional():
    import importlib
    for name in ("conflicts_sql", "requests_sql", "timeline_sql"):
        try:
            yield importlib.import_module(f"slotwise.plans.{name}")
        except ModuleNotFoundError:
            continue
