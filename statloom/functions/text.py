"""Text normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs and line breaks; Spark's trim() removes spaces only.
_EDGE_SPACE = r"^[\s ]+|[\s ]+$"


def strip(c: Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def squish(c: Column) -> Column:
    """Trim and collapse inner white-space runs to one space."""
    return strip(F.regexp_replace(c, r"\s+", " "))


def blank_to_null(c: Column) -> Column:
    """NULL for NULL, empty or all-white-space text."""
    s = strip(c)
    return F.when(s != "", s)


def clean_name(c: Column) -> Column:
    """Lower-case; every run of characters other than a-z and 0-9 becomes '_'; trim '_'."""
    s = F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def letters_upper(c: Column) -> Column:
    """Upper-cased text with every non-letter removed (``PEN M'SIA`` becomes ``PENMSIA``)."""
    return F.regexp_replace(F.upper(F.coalesce(c, F.lit(""))), r"[^\p{L}]", "")


def title_case(c: Column) -> Column:
    """Python-style title case: a letter after a non-letter is upper-cased, other letters lowered.

    Spark's ``initcap`` only capitalises after spaces (``Lain-lain``); this keeps ``Lain-Lain``.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNotNull(), F.array_join(capped, ""))


def pad_code(c: Column, width: int = 2) -> Column:
    """Digits of the cell left-padded with 0 to ``width``; a value without digits is kept.

    ``="5"`` becomes ``05``; longer codes are never truncated (``lpad`` alone would).
    """
    digits = F.regexp_replace(c, r"[^0-9]", "")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.when(digits == "", c).otherwise(padded)


def strip_wp_prefix(c: Column) -> Column:
    """Remove a leading ``W.P.`` (W, optional dot, P, optional dot, spaces)."""
    return F.regexp_replace(c, r"^W\.?P\.?\s*", "")


def recode(c: Column, mapping: dict[str, str], fallback: Column | None = None) -> Column:
    """Exact aliases from a literal map; unmapped values take ``fallback`` (identity by default)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), fallback if fallback is not None else c)


def classify(c: Column, rules: list[tuple[str, str]], default: Column | str | None = None, fold_case: bool = True) -> Column:
    """Label of the first rule whose pattern occurs, else ``default``; ``fold_case`` reads capitals as small letters."""
    out = F.lit(default)
    for pattern, label in reversed(rules):
        out = F.when(c.rlike(f"(?i){pattern}" if fold_case else pattern), F.lit(label)).otherwise(out)
    return out
