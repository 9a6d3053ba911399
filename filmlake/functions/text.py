"""Text functions: dump field decoding and the normalised form used for matching names."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The token a dump writes for a missing value.
NULL_TOKEN = "\\N"

_SPACE_RUN = re.compile(r"\s+")


def decode_escapes(col: Column) -> Column:
    """Decode the backslash escapes \\\\, \\t, \\n and \\r of a dump field, left to right.

    The text is split on escaped backslashes, the other three escapes are decoded inside each
    piece, and the pieces are joined with a single backslash. Other escapes are kept as they are.
    """
    pieces = F.split(col, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.replace(F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")),
                                      F.lit("\\n"), F.lit("\n")),
                            F.lit("\\r"), F.lit("\r")),
    )
    return F.array_join(decoded, "\\")


def decode_dump_field(col: Column) -> Column:
    """A dump field as a value: the null token becomes NULL and escapes are decoded."""
    return (F.when(col == F.lit(NULL_TOKEN), F.lit(None).cast("string"))
            .when(F.instr(col, "\\") > 0, decode_escapes(col))
            .otherwise(col))


def decode_dump_sql(name: str) -> str:
    """The same rules as :func:`decode_dump_field` for column ``name``, as one SQL expression.

    A projection of many columns then costs one call to build instead of dozens per column.
    Backslash, tab, newline and carriage return are written as ``chr`` codes, which constant
    folding turns back into literals.
    """
    c = f"`{name}`"
    bs = "chr(92)"
    pieces = f"split({c}, repeat({bs}, 4), -1)"
    unescape = (f"replace(replace(replace(p, concat({bs}, 't'), chr(9)), concat({bs}, 'n'), chr(10)), "
                f"concat({bs}, 'r'), chr(13))")
    return (f"CASE WHEN {c} = concat({bs}, 'N') THEN CAST(NULL AS STRING) "
            f"WHEN instr({c}, {bs}) > 0 THEN array_join(transform({pieces}, p -> {unescape}), {bs}) "
            f"ELSE {c} END")


def normalize_text_value(text: str | None) -> str | None:
    """NFC form, lower case by Unicode rules, white-space runs made one space, ends trimmed."""
    if text is None:
        return None
    lowered = unicodedata.normalize("NFC", text).lower()
    return _SPACE_RUN.sub(" ", lowered).strip()


@F.pandas_udf(T.StringType())
def normalize_text(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_text_value` over an Arrow batch."""
    return texts.map(normalize_text_value, na_action="ignore")


def normalized(col: Column) -> Column:
    """:func:`normalize_text_value` of a column. ASCII text never leaves the JVM; only the rest goes to Python workers."""
    spaces = r"[\t-\r\x1c-\x20]+"  # the white space of ASCII
    is_ascii = col.rlike(r"\A[\x00-\x7f]*\z")
    plain = F.regexp_replace(F.regexp_replace(F.lower(col), spaces, " "), r"\A |\ \z", "")
    return F.when(is_ascii, plain).otherwise(normalize_text(F.when(~is_ascii, col)))


# Ship this module's functions to Python workers by value, so the vectorised normaliser runs on
# executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
