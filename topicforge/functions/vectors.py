"""Conversions between ML sparse vectors and plain array columns, JVM-side."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VECTOR_HOLDER = StructType([StructField("v", VectorUDT())])


def vector_indices(vector: Column) -> Column:
    """Indices of a vector (0-based, ascending for sparse vectors built by Spark).

    A dense vector yields every index 0..size-1.
    """
    u = F.unwrap_udt(vector)
    return F.when(u["type"] == 0, u["indices"]).otherwise(F.sequence(F.lit(0), F.size(u["values"]) - 1))


def vector_values(vector: Column) -> Column:
    """Values of a vector, aligned with :func:`vector_indices`."""
    return F.unwrap_udt(vector)["values"]


def vector_size(vector: Column) -> Column:
    u = F.unwrap_udt(vector)
    return F.when(u["type"] == 0, u["size"]).otherwise(F.size(u["values"]))


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse ``VectorUDT`` from a size, an index array and a value array.

    The struct layout of the vector type is written through JSON, which keeps
    the conversion inside the JVM (no Python UDF).
    """
    raw = F.struct(
        F.lit(0).cast("byte").alias("type"),
        size.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(raw.alias("v"))), _VECTOR_HOLDER)["v"]
