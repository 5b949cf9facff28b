"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the jobs.

`ledger_prelude.sql` defines the typed ledger `L`, the flat rows `flat`, the per-ledger
parameters `params` and the monthly totals `totals` as common table expressions over the
tables registered as views under their own names; each `<report>.sql` continues from it.
Parameters are the jobs' defaults: reporting date 2026-11-15, top 10 payees, drilldown of
'Despesas essenciais' over all months.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "ledger_prelude")


# Reports computed over part of the landed rows: the filter applied to the flat pages.
LANDED_FILTERS = {
    "ledger_as_of": "snapshot_at <= TIMESTAMPTZ '2026-11-15 23:59:59.999999+00:00'",
}


def reference_sql(name: str) -> str:
    """Full DuckDB query for report `name`."""
    return with_prelude((_HERE / f"{name}.sql").read_text(), LANDED_FILTERS.get(name))


def with_prelude(body: str, landed_filter: str | None = None) -> str:
    """A query body (a SELECT, or further CTEs starting with ',') after the shared prelude.

    With `landed_filter`, the flat pages (and so the ledger) keep only matching landed rows.
    """
    prelude = (_HERE / "ledger_prelude.sql").read_text()
    if landed_filter:
        prelude = prelude.replace("  FROM landed_pages\n),", f"  FROM landed_pages WHERE {landed_filter}\n),", 1)
    body = body.strip()
    if body.startswith(","):
        return f"WITH {prelude}{body}"
    return f"WITH {prelude}\n{body}"
