"""Customer spend segmentation by total revenue."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column


class Segment(NamedTuple):
    """A spend range from `above` (exclusive) to the next segment's `above` (inclusive)."""

    label: str
    above: Decimal


# Default segments and their lower bounds in USD, in ascending order.
SPEND_SEGMENTS = (
    Segment("$0 (no revenue)", Decimal("-0.01")),
    Segment("$0.01–50", Decimal("0")),
    Segment("$50.01–200", Decimal("50")),
    Segment("$200+", Decimal("200")),
)

# Per-period customer states that fall outside the spend segments.
NEGATIVE = "negative"
INACTIVE = "inactive"


def spend_segment(
    total: ColumnOrName, segments: Sequence[Segment] = SPEND_SEGMENTS
) -> Column:
    """Return the segment label for an unrounded total, or null at or below the lowest bound."""
    total = as_column(total)
    return F.coalesce(
        *(F.when(total > bound, label) for label, bound in reversed(segments))
    )


def spend_state(
    total: ColumnOrName, segments: Sequence[Segment] = SPEND_SEGMENTS
) -> Column:
    """Return the segment of a customer who ordered in a period, falling back to `NEGATIVE`."""
    return F.coalesce(spend_segment(total, segments), F.lit(NEGATIVE))
