"""Text cleaning expressions.

Raw codes come with padding.  Only the ASCII space U+0020 is stripped: a tab
or a no-break space is part of the value, so a status spelled with a tab
stays distinct from its plain form, as the warehouse's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" "))


def clean_lower(col: Column | str) -> Column:
    """Trimmed of spaces, then lower-cased."""
    return F.lower(trim_spaces(col))


def clean_upper(col: Column | str) -> Column:
    """Trimmed of spaces, then upper-cased."""
    return F.upper(trim_spaces(col))


def mask_email(col: Column | str) -> Column:
    """Hide an address's local part: its first character, then ``***``.

    Everything before the last ``@`` is replaced; an address without ``@``
    becomes ``***``; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    at = F.length(c) - F.locate("@", F.reverse(c)) + 1
    has_at = F.locate("@", c) > 0
    domain = c.substr(at, F.length(c) - at + 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(has_at, F.concat(c.substr(F.lit(1), F.lit(1)), F.lit("***"), domain))
        .otherwise(F.lit("***"))
    )
