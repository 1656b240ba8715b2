"""Text normalisers for names, provinces, couriers and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces, then upper-case (tabs and inner spaces stay)."""
    return F.upper(F.trim(_col(c)))


def upper_case(c: Column | str) -> Column:
    """Upper-case without trimming, so padded values keep their padding."""
    return F.upper(_col(c))


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every space-separated word and lower-case the rest."""
    return F.initcap(_col(c))


def normalize_email(c: Column | str) -> Column:
    """Keep the local part as typed and lower-case the domain.

    The result is the text before the first ``@``, an ``@``, and the lower-cased text between
    the first and the second ``@``; anything after a second ``@`` is discarded. A value with no
    ``@`` becomes NULL. ``get`` returns NULL for a missing piece instead of raising under ANSI.
    """
    parts = F.split(_col(c), "@", -1)
    return F.concat(F.get(parts, 0), F.lit("@"), F.lower(F.get(parts, 1)))


def at_sign_count(c: Column | str) -> Column:
    """Number of ``@`` characters in a value (NULL for NULL)."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit("@"), F.lit("")))


def email_status(c: Column | str) -> Column:
    """Classify an e-mail as ``null``, ``no_at``, ``multi_at`` or ``ok`` (spacing and case not judged)."""
    col = _col(c)
    n = at_sign_count(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(n == 0, F.lit("no_at"))
        .when(n >= 2, F.lit("multi_at"))
        .otherwise(F.lit("ok"))
    )
