"""Builders of landed page rows and table folders for tests.

All names, payees and amounts built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from ledgerspark import schemas
from ledgerspark.vocabulary import DEFAULT_TAXONOMY, MONTH_NAMES

ABSENT = object()
UTC = dt.timezone.utc


def _select(name):
    if name is ABSENT:
        return None
    return {"id": "s", "type": "select", "select": None if name is None else {"id": "o", "name": name, "color": "gray"}}


def _texts(kind, value):
    if value is ABSENT:
        return None
    if value is None:
        fragments = []
    elif isinstance(value, list):
        fragments = [{"type": "text", "plain_text": v, "href": None} for v in value]
    else:
        fragments = [{"type": "text", "plain_text": value, "href": None}]
    return {"id": "t", "type": kind, kind: fragments}


def properties(date=ABSENT, bank=ABSENT, title=ABSENT, amount=ABSENT, category=ABSENT, month=ABSENT,
               payee=ABSENT, description=ABSENT, installment=ABSENT):
    """Raw page properties. ABSENT leaves the property out; None gives an empty value."""
    return {
        "Data": None if date is ABSENT else {"id": "d", "type": "formula", "formula": {"type": "string", "string": date}},
        "Banco": _select(bank),
        "Transação": _texts("title", title),
        "Valor": None if amount is ABSENT else {"id": "v", "type": "number", "number": amount},
        "Tipo de despesa": _select(category),
        "Mês de pagamento": _select(month),
        "Favorecido": _texts("rich_text", payee),
        "Descrição": _texts("rich_text", description),
        "Parcela": _texts("rich_text", installment),
    }


def landed_row(ledger_id, page_id, props, snapshot_at=None, response_no=0, edited=None, archived=False,
               has_more=False):
    snapshot_at = snapshot_at or dt.datetime(2026, 12, 1, tzinfo=UTC)
    edited = edited or dt.datetime(2026, 11, 30, tzinfo=UTC)
    return {
        "ledger_id": ledger_id, "snapshot_at": snapshot_at, "response_no": response_no, "has_more": has_more,
        "next_cursor": "c" if has_more else None, "page_id": page_id, "created_time": edited,
        "last_edited_time": edited, "archived": archived, "properties": props,
    }


def write_tables(spark, folder, landed_rows, settings=(), caps=(), debts=(), households=()):
    """Write a complete tables folder: landed pages, default taxonomy and calendar, parameters."""
    os.makedirs(folder, exist_ok=True)

    def save(name, rows, schema):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )

    save("landed_pages", landed_rows, schemas.LANDED_PAGES)
    save("category_groups", DEFAULT_TAXONOMY.items(), schemas.TAXONOMY)
    save("pay_months", [(m, i + 1) for i, m in enumerate(MONTH_NAMES)], schemas.CALENDAR)
    save("ledger_settings", settings, schemas.LEDGER_SETTINGS)
    save("spending_caps", caps, schemas.SPENDING_CAPS)
    save("debts", debts, schemas.DEBTS)
    save("ledger_households", households, schemas.LEDGER_HOUSEHOLDS)
    return folder
