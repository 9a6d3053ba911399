"""Column functions: guarded casts, year arithmetic, text decoding and normalising, lookup answers."""

from filmlake.functions.casts import flag, safe_decimal, safe_int
from filmlake.functions.dates import age, year_span
from filmlake.functions.lookup import release_info
from filmlake.functions.text import decode_dump_field, decode_escapes, normalize_text, normalize_text_value

__all__ = ["age", "decode_dump_field", "decode_escapes", "flag",
           "normalize_text", "normalize_text_value", "release_info", "safe_decimal", "safe_int",
           "year_span"]
