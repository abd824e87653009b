"""Request intake: calls to one named function become rows for its service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_FN = "words"
HELLO_FN = "hello"


def requests_for(calls: DataFrame, fn: str) -> DataFrame:
    """Calls whose ``fn`` equals ``fn`` exactly (case and white space matter).

    The filter is a plain equality, so on a parquet table it is pushed into
    the scan.
    """
    return calls.where(F.col("fn") == F.lit(fn))
