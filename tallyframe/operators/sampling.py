"""Reproducible random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_exactly(df: DataFrame, size: int, id_col: str, seed: int) -> DataFrame:
    """Sample `size` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest hashes of `seed` and the unique `id_col`, so the sample does
    not depend on input order or partitioning. The table is not shuffled.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(size)
