"""Vector arithmetic on embeddings stored in array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, sqrt, transform

from shoptrail.functions.lists import total


def squared_norm(vector: Column) -> Column:
    """Compute a vector's squared L2 norm in double precision."""
    return total(transform(vector.cast("array<double>"), lambda value: value * value))


def l2_normalize(vector: Column) -> Column:
    """Scale a vector to unit length. Single-element arrays avoid re-evaluating subexpressions."""

    def normalize(values: Column) -> Column:
        norms = array(sqrt(squared_norm(values)))
        return transform(
            norms, lambda norm: transform(values, lambda value: value / norm)
        )[0]

    return transform(array(vector), normalize)[0]


def vector_sum(column: str, width: int, weight_col: str | None = None) -> Column:
    """Sum a vector column element-wise across rows, optionally weighted by ``weight_col``.

    Using one built-in sum per dimension preserves codegen and allows map-side partial aggregation.
    """
    sums = (
        f"sum(`{column}`[{dim}] * {f'`{weight_col}`' if weight_col else 1})"
        for dim in range(width)
    )
    return expr(f"array({', '.join(sums)})")
