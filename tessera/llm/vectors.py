"""What the operators on embedding vectors share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def component_type(df: DataFrame, vector_col: str) -> str:
    """The vector column's type in Spark's notation."""
    return df.schema[vector_col].dataType.simpleString()


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)
