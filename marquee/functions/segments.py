"""Audience segments: age bands over the stored age codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADULT_AGE = 18

# Age band labels and their inclusive lower and upper bounds, applied to the
# stored number (an age code such as 35 covers ages 35-44 but lands in 18-35).
AGE_BANDS = [("18-35", 18, 35), ("36-50", 36, 50), ("50+", 51, None)]


def age_band(col="age") -> Column:
    """Band label of an age; null for a null age or one under 18."""
    age = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
