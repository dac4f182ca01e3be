"""Keyword text keys."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def lowercase_keyword(keyword: Column | str) -> Column:
    """Lower-case by the Unicode default mapping; no trimming, no normalisation."""
    c = F.col(keyword) if isinstance(keyword, str) else keyword
    return F.lower(c)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normaliser).  Apply to distinct values only."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


@lru_cache(maxsize=1)
def _marks() -> re.Pattern:
    """All characters of category Mn."""
    return re.compile("[%s]" % "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Mn"))


@F.pandas_udf(T.StringType())
def without_marks(texts: pd.Series) -> pd.Series:
    """Decomposed form (NFD) without accents and other combining marks.  Apply to distinct values only."""
    marks = _marks()
    return texts.map(lambda t: None if t is None else marks.sub("", unicodedata.normalize("NFD", t)))


def folded(text: Column) -> Column:
    """Form that spellings of a keyword share: no marks, lower case, plain 'd' for 'đ', single spaces."""
    return fold_spaces(F.translate(F.lower(without_marks(text)), "đ", "d"))


def trim_spaces(text: Column) -> Column:
    """Remove white space of any kind at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def fold_spaces(text: Column) -> Column:
    """Trim white space at both ends and collapse inner runs of white space to one space."""
    return F.regexp_replace(trim_spaces(text), r"(?U)\s+", " ")
