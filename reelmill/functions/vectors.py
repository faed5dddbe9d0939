"""Arithmetic on factor vectors, stored as numeric arrays of length ``rank``.

Sums are unrolled so that they benefit from whole-stage code generation, which ``aggregate`` and
``zip_with`` do not support. Vectors are passed as column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, sqrt


def element_sql(vector_col: str, index: int) -> str:
    """Return a SQL expression for one element as a double; it evaluates to null if out of bounds."""
    return f"CAST(get(`{vector_col}`, {index}) AS DOUBLE)"


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check whether the array contains exactly ``rank`` elements, all finite."""
    all_finite_sql = f"forall(`{vector_col}`, x -> abs(x) < double('inf'))"
    return expr(f"size(`{vector_col}`) = {rank} AND {all_finite_sql}")


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Compute the dot product in double precision; return null if either vector is null."""
    terms = (
        f"{element_sql(left_col, i)} * {element_sql(right_col, i)}" for i in range(rank)
    )
    return expr(" + ".join(terms))


def distance(left_col: str, right_col: str, rank: int) -> Column:
    """Compute the Euclidean distance in double precision."""
    terms = (
        f"pow({element_sql(left_col, i)} - {element_sql(right_col, i)}, 2)"
        for i in range(rank)
    )
    return sqrt(expr(" + ".join(terms)))


def mean_vector(vector_col: str, rank: int) -> Column:
    """Aggregate vectors into their element-wise mean."""
    return array(*(expr(f"avg({element_sql(vector_col, i)})") for i in range(rank)))
