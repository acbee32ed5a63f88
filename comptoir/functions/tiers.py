"""Loyalty card tiers.

A stored tier is valid when it equals one of the valid tiers ignoring case and
accents (composed or decomposed); spaces are significant, so ' bronze' is not
valid. The comparison runs under Spark's UNICODE_CI_AI collation, inside the
JVM, so it stays in whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid loyalty tiers (gold, silver, bronze) and the label given to any
# other non-NULL value, as the shop spells them.
VALID_TIERS = ("or", "argent", "bronze")
UNKNOWN_TIER = "inconnue"

_COLLATION = "UNICODE_CI_AI"


def canonical_tier(tier: Column) -> Column:
    """The valid tier in lower case, or NULL when the value is not a valid tier."""
    folded = F.collate(tier, _COLLATION)
    expr = F.when(folded == F.lit(VALID_TIERS[0]), F.lit(VALID_TIERS[0]))
    for name in VALID_TIERS[1:]:
        expr = expr.when(folded == F.lit(name), F.lit(name))
    return expr


def normalize_tier(tier: Column) -> Column:
    """Valid tier in lower case; `inconnue` for other non-NULL values; NULL stays NULL."""
    return F.when(tier.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(canonical_tier(tier), F.lit(UNKNOWN_TIER))
    )


def guarded_tier(current: Column, requested: Column) -> Column:
    """The tier after a change request, as the update guard decides.

    A valid request sets the tier; a NULL request sets NULL; an invalid request
    keeps the current tier if it is valid, else sets `inconnue`.
    """
    wanted = canonical_tier(requested)
    kept = canonical_tier(current)
    return (
        F.when(requested.isNull(), F.lit(None).cast("string"))
        .when(wanted.isNotNull(), wanted)
        .otherwise(F.coalesce(kept, F.lit(UNKNOWN_TIER)))
    )
