"""Text predicates used by the audits."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Java regular expressions with Unicode character classes, so that \s is the
# Unicode White_Space property rather than ASCII white space only.
BLANK_PATTERN = r"(?U)^\s*$"
PADDED_PATTERN = r"(?U)^\s|\s$"


def is_blank(text: Column) -> Column:
    """True for '' or text made only of Unicode white space; NULL for NULL."""
    return text.rlike(BLANK_PATTERN)


def is_padded(text: Column) -> Column:
    """True when the text starts or ends with Unicode white space."""
    return text.rlike(PADDED_PATTERN)


@F.pandas_udf(BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    """True when the text equals its Unicode NFC normalisation (Spark has no built-in for it)."""
    return text.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s)).astype("boolean")
