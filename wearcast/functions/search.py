"""Binary search in a constant sorted array."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def sorted_array_literal(elements: Sequence[str], data_type: DataType) -> Column:
    """Parse JSON ``elements`` into an ascending array of ``data_type``, which Catalyst constant-folds to a literal."""
    return F.sort_array(
        F.from_json(F.lit(f"[{','.join(elements)}]"), ArrayType(data_type))
    )


def search_sorted(
    value: Column,
    boundaries: Sequence[str],
    data_type: DataType,
    inclusive: bool = True,
) -> Column:
    """Count the ``boundaries`` <= ``value``, or < ``value`` if not ``inclusive``. See ``sorted_array_literal``."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(1, len(boundaries).bit_length())))
    )

    def binary_search(sorted_array: Column, target: Column) -> Column:
        def advance(rank: Column, step: Column) -> Column:
            candidate = rank.bitwiseOR(step)
            boundary = F.try_element_at(sorted_array, candidate)
            return F.call_function(
                "if",
                boundary <= target if inclusive else boundary < target,
                candidate,
                rank,
            )

        return F.aggregate(F.expr(f"array({steps})"), F.lit(0), advance)

    # Wrap both inputs in single-element arrays so they are evaluated once rather than at every step.
    ranks = F.zip_with(
        F.array(sorted_array_literal(boundaries, data_type)),
        F.array(value),
        binary_search,
    )
    # Make the result non-nullable so Catalyst does not repeat the search in an inferred null filter.
    return F.coalesce(ranks[0], F.lit(0))
