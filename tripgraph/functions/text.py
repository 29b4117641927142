"""Text normalisation for comparing result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Unicode treats as whitespace at the ends of a line: tab, LF, U+000B,
# U+000C, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000 (Java regex character class).
UNICODE_SPACE_CLASS = (
    r"[\t\n\u000B\u000C\r\u001C-\u001F\u0020\u0085\u00A0\u1680"
    r"\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)


def strip_unicode_space(text: Column) -> Column:
    """Drop leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, F.lit(f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"), F.lit("")
    )


def line_normal_form(text: Column | str) -> Column:
    """Strip Unicode whitespace at both ends, then delete every U+0020."""
    text = F.col(text) if isinstance(text, str) else text
    return F.replace(strip_unicode_space(text), F.lit(" "), F.lit(""))
