"""Hashed term-frequency vectors."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName

VECTOR_SIZE = 2**18


def build_hashing_tf(
    words: str = "words", vector: str = "features", size: int = VECTOR_SIZE
) -> HashingTF:
    """Build a HashingTF that uses MurmurHash3 to map words to sparse term-frequency vectors for MLlib estimators."""
    return HashingTF(inputCol=words, outputCol=vector, numFeatures=size)


def slots(sparse_vector: ColumnOrName) -> Column:
    """Return the active indices of a sparse vector in ascending order."""
    return F.unwrap_udt(sparse_vector)["indices"]


def sparse_vector_values(sparse_vector: ColumnOrName) -> Column:
    """Return the values of a sparse vector, aligned with the indices from ``slots``."""
    return F.unwrap_udt(sparse_vector)["values"]
