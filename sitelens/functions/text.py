"""Text normalisation Column builders."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Leading or trailing white space under Unicode rules (Java's (?U) flag),
# the same set Python's str.strip() removes.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (trim() only drops spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


@pandas_udf(T.StringType())
def _casefold(s: pd.Series) -> pd.Series:
    return s.str.casefold()


def casefold(c: Column) -> Column:
    """Full Unicode case folding (``ß`` folds to ``ss``), Arrow-batched.

    Spark's lower() keeps ``ß``; matching place names needs the full fold.
    """
    return _casefold(c)


def clean_sentence(c: Column) -> Column:
    """Display form of an opinion sentence.

    In order: ``'m`` becomes `` am``, ``'ve`` becomes `` have``, other ASCII
    apostrophes are deleted, newlines become spaces, then the ends are
    stripped of Unicode white space.
    """
    out = F.replace(c, F.lit("'m"), F.lit(" am"))
    out = F.replace(out, F.lit("'ve"), F.lit(" have"))
    out = F.replace(out, F.lit("'"), F.lit(""))
    out = F.replace(out, F.lit("\n"), F.lit(" "))
    return strip_unicode(out)
