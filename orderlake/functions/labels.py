"""Normalize free-text labels, such as regions and categories, for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_label(label: Column | str) -> Column:
    """Lowercase and trim the label, and collapse repeated spaces."""
    folded = F.trim(F.lower(label))
    return F.when(folded.contains("  "), F.regexp_replace(folded, " +", " ")).otherwise(
        folded
    )


def normalize_label(label: Column | str) -> Column:
    """Apply Unicode NFKC normalization, then ``fold_label``.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    labels rather than to every order line.
    """

    @F.pandas_udf("string")
    def nfkc(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFKC")

    return fold_label(nfkc(label))
