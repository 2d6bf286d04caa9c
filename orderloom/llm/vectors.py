"""Column expressions on embedding vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector_column: str) -> Column:
    """Return whether the vector is non-null and contains only finite values. The result is never null."""
    return F.coalesce(
        F.forall(vector_column, lambda x: F.abs(x) < math.inf), F.lit(False)
    )


def is_finite_nonzero(vector_column: str) -> Column:
    """Return whether the vector is finite and has a nonzero component. The result is never null."""
    return is_finite(vector_column) & F.exists(vector_column, lambda x: x != 0)
