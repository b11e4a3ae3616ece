"""Text transforms: taxpayer numbers, card masking and branch labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored card number shows only its last four characters after this prefix.
MASK_PREFIX = "**** **** **** "
# A branch name is this word and a space, then the city.
BRANCH_PREFIX = "Agência "

MASKED_PATTERN = r"^\*\*\*\* \*\*\*\* \*\*\*\* [0-9]{4}\z"


def normalize_tax_id(c: Column) -> Column:
    """Remove every '.' and '-' and nothing else; the result stays text, so leading zeros stay."""
    return F.translate(c, ".-", "")


def mask_card_number(c: Column) -> Column:
    """The mask prefix followed by the last four characters of c (all of c if shorter)."""
    return F.concat(F.lit(MASK_PREFIX), F.right(c, F.lit(4)))


def is_masked(c: Column) -> Column:
    """True when c is exactly the mask prefix followed by four ASCII digits."""
    return c.rlike(MASKED_PATTERN)


def prefix_label(c: Column) -> Column:
    """'Agência ' followed by c as stored; NULL stays NULL."""
    return F.concat(F.lit(BRANCH_PREFIX), c)


def fold_accents(c: Column) -> Column:
    """Lower-case c and drop the accents used in Portuguese words, also those stored as characters of their own."""
    return F.translate(F.regexp_replace(F.lower(c), "[\u0300-\u036f]", ""), "áàâãäéèêëíìîïóòôõöúùûüç", "aaaaaeeeeiiiiooooouuuuc")
