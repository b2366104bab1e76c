"""Checks on learner names that affect how the report prints or groups them, and their clean form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.BooleanType())
def _not_nfc(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else not unicodedata.is_normalized("NFC", s)
    ).astype("boolean")


def is_not_nfc(name: Column | str) -> Column:
    """True when a name differs from its Unicode NFC form.

    Spark has no normalization function, so this one check runs in Python,
    one Arrow batch at a time. It is only applied to the learner directory,
    never to the completions log. Null names give false.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.coalesce(_not_nfc(col), F.lit(False))


# The characters with the Unicode property White_Space. Python also strips four
# control characters that don't have it.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def cleaned(name: str | None) -> str | None:
    """A name in NFC, without outer white space, with full case folding (``ß`` gives ``ss``)."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).strip(WHITE_SPACE).casefold())


@F.pandas_udf(T.StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """:func:`cleaned` as a column. Spark can neither normalize nor fold case; apply it to distinct names only."""
    return names.map(cleaned, na_action="ignore").astype(object)
