"""Weight tiers of a constituent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive, percent points) and the tier names: small, medium,
# large.  Anything above the last bound, NaN included, is the last label.
TIER_BOUNDS = (0.1, 1.0)
TIER_LABELS = ("pequena", "media", "grande")


def weight_tier(c, bounds=TIER_BOUNDS, labels=TIER_LABELS) -> Column:
    """Label a weight; NULL stays NULL, NaN is the top tier.

    The last branch tests ``> bound`` explicitly so that a NULL weight falls
    through every branch instead of landing in the top tier.
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for bound, label in zip(bounds, labels):
        cond = col <= F.lit(float(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    top = (col > F.lit(float(bounds[-1]))) | F.isnan(col)
    return expr.when(top, labels[len(bounds)])
