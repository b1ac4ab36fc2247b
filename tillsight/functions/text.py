"""Text helpers for matching user-entered product names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(col_name: str) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapse repeated spaces and trim it.

    Spark has no built-in Unicode normalization, so that step and lowercasing run in a pandas UDF.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_lowercase_nfc(col_name), " {2,}", " "))
