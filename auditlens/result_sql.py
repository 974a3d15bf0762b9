"""Plain-SQL statements of what some jobs return, used to test them.

Each ``.sql`` file beside a job's module states that job's result in portable
SQL over views named like the tables (``trail_events``, ``log_deliveries``,
...). Tests run it on an embedded engine and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("auditlens.operators", "auditlens.plans", "auditlens.sources", "auditlens.streaming")

# Jobs whose result is, by definition, another job's result.
_SAME_RESULT = {
    "stream_account_creation": "account_creation",
    "stream_bucket_weakening": "bucket_weakening",
    "stream_discovery_burst": "discovery_burst",
    "stream_logging_impairment": "logging_impairment",
}


def available() -> dict[str, str]:
    """Name -> SQL text of every statement shipped with the library."""
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        folder = resources.files(pkg) / "sql"
        if not folder.is_dir():
            continue
        for entry in folder.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    for name, same in _SAME_RESULT.items():
        if same in out:
            out[name] = out[same]
    return out


def statement(name: str) -> str:
    return available()[name]
