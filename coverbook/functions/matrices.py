"""Linear algebra on small vectors (array columns) and matrices (row-major nested arrays)."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors."""
    terms = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def matrix_vector_product(matrix: np.ndarray, vector: Column) -> Column:
    """Multiply a constant matrix by each row's vector."""
    rows = F.from_json(F.lit(json.dumps(matrix.tolist())), "array<array<double>>")
    return F.transform(rows, lambda row: dot(row, vector))


def product(left: Column, right: Column) -> Column:
    """Multiply two square matrices."""

    def compute_entry(row: Column, col_index: Column) -> Column:
        return dot(
            row, F.transform(right, lambda right_row: F.get(right_row, col_index))
        )

    return F.transform(
        left,
        lambda row: F.transform(
            row, lambda _, col_index: compute_entry(row, col_index)
        ),
    )


def matrix_power(matrix: Column, exponent: int) -> Column:
    """Raise a square matrix to a power of 1 or more."""
    return F.aggregate(F.array_repeat(matrix, exponent - 1), matrix, product)
