"""Address-text parsing as native column expressions.

Geocoded addresses follow ``street, number - neighbourhood, city - state,
postcode, country``.  Parts are taken by counting comma fields from the end,
so short forms (``city - state, country``) give NULL parts instead of wrong
ones.  Nothing is trimmed: parts keep their leading space, case and Unicode
form, so that equal texts and only equal texts group together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _after_last_hyphen(field: Column) -> Column:
    # text after the last '-', or the whole field when it has none
    return F.substring_index(field, "-", -1)


def comma_field_from_end(address: Column | str, k: int) -> Column:
    """The k-th comma-separated field counted from the end; NULL if too few."""
    return F.try_element_at(F.split(_col(address), ",", -1), F.lit(-k))


def neighbourhood(address: Column | str) -> Column:
    """Fourth field from the end, then the text after its last hyphen."""
    return _after_last_hyphen(comma_field_from_end(address, 4))


def street(address: Column | str) -> Column:
    """First comma field, then the text after its last hyphen."""
    return _after_last_hyphen(F.substring_index(_col(address), ",", 1))


def postcode(address: Column | str) -> Column:
    """Second comma field from the end; NULL when there is only one field."""
    return comma_field_from_end(address, 2)


def rstrip_unicode(text: Column | str) -> Column:
    """Remove trailing white space of any Unicode kind (tabs, NBSP, ...)."""
    return F.regexp_replace(_col(text), r"(?U)\s+$", "")


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode NFC, so that an accented letter is one character however it was typed."""
    return texts.str.normalize("NFC")


@F.pandas_udf(T.StringType())
def decomposed(texts: pd.Series) -> pd.Series:
    """Unicode NFD: accents are characters of their own."""
    return texts.str.normalize("NFD")


def plain_words(text: Column | str) -> Column:
    """Text as people type it in a hurry: no accents, lower case, one space between runs of letters and digits."""
    bare = F.lower(F.regexp_replace(decomposed(_col(text)), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(bare, r"[^\p{L}\p{Nd}]+", " "))


def cleaned(text: Column | str) -> Column:
    """Composed text with single spaces between its words; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(composed(_col(text)), r"(?U)\s+", " ")), F.lit(""))


def with_address_parts(df, address_col: str = "endereco"):
    """Add ``rua``, ``cep`` and ``bairro`` parsed from ``address_col``."""
    a = F.col(address_col)
    return df.withColumns({"rua": street(a), "cep": postcode(a), "bairro": neighbourhood(a)})
