"""Reading and making MLlib's sparse vectors with built-in functions."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from postsieve import schemas


def slots(vector: Column | str) -> Column:
    """The occupied slots of a sparse vector, in rising order."""
    return F.unwrap_udt(vector)["indices"]


def values(vector: Column | str) -> Column:
    """The values in the occupied slots of a sparse vector."""
    return F.unwrap_udt(vector)["values"]


def total(vector: Column | str) -> Column:
    """The sum of a vector. It is taken in slot order, so word order cannot change a result."""
    return F.aggregate(values(vector), F.lit(0.0), lambda so_far, value: so_far + value)


def l2_norm(vector: Column | str) -> Column:
    """The Euclidean length of a vector."""
    return F.sqrt(
        F.aggregate(values(vector), F.lit(0.0), lambda so_far, v: so_far + v * v)
    )


def sparse_vector(size: int, indices: Column, numbers: Column) -> Column:
    """A vector built inside the JVM, by reading the JSON form of its storage layout."""
    layout = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        numbers.alias("values"),
    )
    wrapped = F.to_json(F.struct(layout.alias("vector")))
    return F.from_json(wrapped, schemas.struct(vector=VectorUDT()))["vector"]
