"""One spelling for names that were retyped in another case, spacing or Unicode form."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACES = re.compile(f"[{''.join(map(chr, _WHITE_SPACE))}]+")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def one_spelling(name: str | None, upper: bool = False) -> str | None:
    """Lower (or upper) case, single inner spaces, composed accents; None if nothing remains."""
    if name is None:
        return None
    cased = name.upper() if upper else name.lower()
    return unicodedata.normalize("NFC", _SPACES.sub(" ", cased).strip(" ")) or None


def same_name(name: str | Column, upper: bool = False) -> Column:
    """``one_spelling`` of a column.

    Spark has no function that composes accents, so this runs in Arrow batches. Apply it to the
    description log, which is small, and not to rows joined to it.
    """
    @F.pandas_udf("string")
    def spelled(names: pd.Series) -> pd.Series:
        return names.map(lambda n: one_spelling(n, upper), na_action="ignore").astype(object)

    return spelled(name)
