"""Declared schemas: landed API pages, the typed ledger and the dimension tables.

Every read declares its schema, so nested column pruning reaches the Parquet scan and a
drifting file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_FRAGMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("plain_text", T.StringType()),
    T.StructField("href", T.StringType()),
])

_SELECT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("color", T.StringType()),
])


def _property(kind: str, value_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField(kind, value_type),
    ])


SELECT_PROPERTY = _property("select", _SELECT)
TITLE_PROPERTY = _property("title", T.ArrayType(_FRAGMENT))
RICH_TEXT_PROPERTY = _property("rich_text", T.ArrayType(_FRAGMENT))
NUMBER_PROPERTY = _property("number", T.DoubleType())
FORMULA_PROPERTY = _property("formula", T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("string", T.StringType()),
]))

# Source property name -> its kind. The names are the source database's column names.
PAGE_PROPERTIES = {
    "Data": "formula",
    "Banco": "select",
    "Transação": "title",
    "Valor": "number",
    "Tipo de despesa": "select",
    "Mês de pagamento": "select",
    "Favorecido": "rich_text",
    "Descrição": "rich_text",
    "Parcela": "rich_text",
}

_KIND_TYPES = {
    "formula": FORMULA_PROPERTY,
    "select": SELECT_PROPERTY,
    "title": TITLE_PROPERTY,
    "number": NUMBER_PROPERTY,
    "rich_text": RICH_TEXT_PROPERTY,
}

PROPERTIES = T.StructType([T.StructField(name, _KIND_TYPES[kind]) for name, kind in PAGE_PROPERTIES.items()])

# One landed page version per row, as the fetcher writes it.
LANDED_PAGES = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("snapshot_at", T.TimestampType()),
    T.StructField("response_no", T.IntegerType()),
    T.StructField("has_more", T.BooleanType()),
    T.StructField("next_cursor", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("last_edited_time", T.TimestampType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("properties", PROPERTIES),
])

# One raw API page inside a response's `results` list.
API_PAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("last_edited_time", T.TimestampType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("properties", PROPERTIES),
])

# One API response file.
API_RESPONSE = T.StructType([
    T.StructField("results", T.ArrayType(API_PAGE)),
    T.StructField("has_more", T.BooleanType()),
    T.StructField("next_cursor", T.StringType()),
])

# The typed ledger: one row per live page.
LEDGER_COLUMNS = [
    "ledger_id", "txn_id", "txn_date", "bank", "title", "amount", "category",
    "pay_month", "payee", "description", "installment", "macro_group", "month_no",
]

LEDGER = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("bank", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("pay_month", T.StringType()),
    T.StructField("payee", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("installment", T.StringType()),
    T.StructField("macro_group", T.StringType()),
    T.StructField("month_no", T.IntegerType()),
])

TAXONOMY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("macro_group", T.StringType()),
])

CALENDAR = T.StructType([
    T.StructField("pay_month", T.StringType()),
    T.StructField("month_no", T.IntegerType()),
])

LEDGER_SETTINGS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("database_id", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("ledger_year", T.IntegerType()),
    T.StructField("opening_balance", T.DoubleType()),
    T.StructField("investment_target", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

LEDGER_HOUSEHOLDS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
])

SPENDING_CAPS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("macro_group", T.StringType()),
    T.StructField("cap", T.DoubleType()),
])

DEBTS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("liability", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("debt", T.DoubleType()),
])

# Per-ledger parameters with defaults applied.
LEDGER_PARAMS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("own_name", T.StringType()),
    T.StructField("opening_balance", MONEY),
    T.StructField("investment_target", MONEY),
    T.StructField("cap_essentials", MONEY),
    T.StructField("cap_discretionary", MONEY),
    T.StructField("cap_taxes", MONEY),
    T.StructField("house_debt", MONEY),
    T.StructField("land_debt", MONEY),
])
