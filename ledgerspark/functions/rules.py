"""Column predicates and parsers for the ledger's accounting rules.

All are built-in expressions (no Python UDFs). Text tests follow the rules users rely on:
lower-casing only, no trimming, no accent folding and no Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import (
    CARD_BILL_PHRASE,
    CARD_PAYEE_FRAGMENTS,
    INVESTMENT_FRAGMENT,
    MISSING_TEXT,
    MONTH_NAMES,
)

# Day-first date: day and month of one or two digits, a four-digit year, '/' between.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Installment label 'k/n': two integers around one '/', each with optional spaces and sign.
INSTALLMENT_LABEL = r"^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$"


def is_card_bill(category: Column) -> Column:
    """True when the lower-cased category contains the card-bill phrase (any spelling or suffix)."""
    return F.lower(category).contains(CARD_BILL_PHRASE)


def names_investment(category: Column) -> Column:
    """True when the lower-cased category contains the fragment that cost analysis excludes."""
    return F.lower(category).contains(INVESTMENT_FRAGMENT)


def is_card_payee(payee: Column) -> Column:
    lowered = F.lower(payee)
    test = F.lit(False)
    for fragment in CARD_PAYEE_FRAGMENTS:
        test = test | lowered.contains(fragment)
    return test


# Characters with a meaning in a regular expression, escaped when a name must match literally.
REGEX_METACHARACTERS = r"([\\\[\](){}.*+?^$|])"


def own_name_pattern(own_name: Column) -> Column:
    """Case-insensitive (Unicode case) pattern of the owner's name, used as a regular expression.

    A name that is not a valid expression (say, an unbalanced parenthesis) is matched literally
    instead, so one ledger's setting cannot fail a job over all ledgers. Meant for the small
    per-ledger parameter table: validity is checked by compiling the pattern once per ledger.
    """
    pattern = F.concat(F.lit("(?iu)"), own_name)
    compiles = F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    literal = F.concat(F.lit("(?iu)"), F.regexp_replace(own_name, REGEX_METACHARACTERS, r"\\$1"))
    return F.when(compiles.isNotNull(), pattern).otherwise(literal)


def matches_own_name(payee: Column, pattern: Column) -> Column:
    """Unanchored search of an owner-name pattern (see `own_name_pattern`) in the payee."""
    return F.regexp_like(payee, pattern)


def day_first_date(text: Column) -> Column:
    """Parse 'd/M/yyyy'; anything else (ISO form, impossible dates, words, empty, NULL) is NULL."""
    return F.when(
        text.rlike(DAY_FIRST_DATE), F.try_to_date(text, "d/M/yyyy")
    )


def installment_part(label: Column, part: int) -> Column:
    """Current (part 1) or total (part 2) installment number of a valid 'k/n' label, else NULL.

    Values outside the 32-bit range are NULL.
    """
    digits = F.regexp_extract(label, INSTALLMENT_LABEL, part)
    return F.when(label.rlike(INSTALLMENT_LABEL), digits.try_cast("int"))


def is_valid_installment(label: Column) -> Column:
    return installment_part(label, 1).isNotNull() & installment_part(label, 2).isNotNull()


def is_bad_installment(label: Column) -> Column:
    """A label that is neither 'N/A' nor a valid 'k/n'."""
    return (label != F.lit(MISSING_TEXT)) & ~F.coalesce(is_valid_installment(label), F.lit(False))


def month_name(month_no: Column) -> Column:
    """Portuguese name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), month_no)


def money_sum(c: Column) -> Column:
    """Sum of money that is 0 over no rows and stays decimal(18,2)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def money(c: Column) -> Column:
    return c.cast(MONEY)
