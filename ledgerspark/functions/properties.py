"""Column expressions that read one raw page property with the source's defaults.

Every expression is a built-in Spark expression, so flattening stays inside whole-stage
codegen and nested-field pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import MISSING_TEXT, UNTITLED


def prop(name: str, properties: str = "properties") -> Column:
    """The raw property struct `name` (NULL when the property is absent)."""
    return F.col(properties).getField(name)


def select_text(p: Column) -> Column:
    """A select property's chosen name; 'N/A' if absent, unselected or unnamed."""
    return F.coalesce(p.getField("select").getField("name"), F.lit(MISSING_TEXT))


def first_fragment_text(p: Column, kind: str = "rich_text") -> Column:
    """The first text fragment's plain text; 'N/A' if absent or empty. Later fragments are ignored."""
    return F.coalesce(F.get(p.getField(kind), 0).getField("plain_text"), F.lit(MISSING_TEXT))


def first_person(p: Column) -> Column:
    """A people property's first person's name; 'N/A' if absent or empty."""
    return F.coalesce(F.get(p.getField("people"), 0).getField("name"), F.lit(MISSING_TEXT))


def title_text(p: Column) -> Column:
    """A title's first fragment; 'Sem Título' when the property exists with no fragment, 'N/A' when absent."""
    fragments = p.getField("title")
    return (
        F.when(p.isNull(), F.lit(MISSING_TEXT))
        .when(F.coalesce(F.size(fragments), F.lit(-1)) <= 0, F.lit(UNTITLED))
        .otherwise(F.coalesce(F.get(fragments, 0).getField("plain_text"), F.lit(MISSING_TEXT)))
    )


def formula_text(p: Column) -> Column:
    """A formula property's string value; NULL when absent or null."""
    return p.getField("formula").getField("string")


def number_cents(p: Column) -> Column:
    """A number property rounded half up to cents; 0 when absent or null."""
    return F.coalesce(to_money(p.getField("number")), F.lit(0).cast(MONEY))


def to_money(c: Column) -> Column:
    """Round a double to cents, half up on its shortest decimal form, as decimal(18,2)."""
    return c.cast(MONEY)
