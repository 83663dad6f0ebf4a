"""Map star ratings to sentiment classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels and their rating thresholds on a ten-star scale.
UNRATED, BAD, MODERATE, GOOD = 0, 1, 2, 3
NO_RATING = -1
MAX_BAD_STARS = 3
MAX_MODERATE_STARS = 7


def rating_class(rating: Column | str) -> Column:
    """Map a rating to its class. The range is not validated: 0 is ``BAD`` and 11 is ``GOOD``."""
    stars = F.col(rating) if isinstance(rating, str) else rating
    return (
        F.when(stars == NO_RATING, UNRATED)
        .when(stars <= MAX_BAD_STARS, BAD)
        .when(stars <= MAX_MODERATE_STARS, MODERATE)
        .when(stars.isNotNull(), GOOD)
    )


def count_class(label_col: str, value: int) -> Column:
    """Aggregate: count the rows where ``label_col`` equals the given class."""
    return F.count_if(F.col(label_col) == value)


def balance(label_col: str) -> Column:
    """Aggregate: ``GOOD`` count minus ``BAD`` count. Divide by the row count for net sentiment."""
    return count_class(label_col, GOOD) - count_class(label_col, BAD)
