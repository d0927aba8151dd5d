"""Text column expressions: slugs, accent folding and name/postcode normalisation.

All of them are native Spark expressions (``translate``, ``regexp_replace``,
``lower``), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin accented letters and the plain letters they fold to, position by position:
# á à â ã ä → a, é ê è → e, í → i, ó ô õ ö → o, ú ü → u, ç → c, then the capitals.
ACCENTED = "áàâãäéêèíóôõöúüçÁÀÂÃÄÉÊÈÍÓÔÕÖÚÜÇ"
FOLDED = "aaaaaeeeioooouucAAAAAEEEIOOOOUUC"


def fold_accents(col: Column) -> Column:
    """Replace the Latin accented letters above with their plain letters."""
    return F.translate(col, ACCENTED, FOLDED)


def slug(col: Column) -> Column:
    """Lower-case, fold Latin accents, and turn every blank and hyphen into ``_``.

    No trimming: edge blanks become ``_``. ``'Pré-natal e Obstetrícia'`` gives
    ``'pre_natal_e_obstetricia'``.
    """
    return F.translate(fold_accents(F.lower(col)), " -", "__")


def collapse_blanks(col: Column) -> Column:
    """Trim and collapse inner white space to single blanks."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def normalized_name(col: Column) -> Column:
    """Name key for matching establishments: trimmed, collapsed, lower-cased, accents folded."""
    return fold_accents(F.lower(collapse_blanks(col)))


def is_blank(col: Column) -> Column:
    """True when the text is NULL or only white space."""
    return col.isNull() | (F.regexp_replace(col, r"\s", "") == "")


def postcode8(col: Column) -> Column:
    """Digits of a postcode, left-padded with zeros to eight characters; more digits stay, and so does NULL."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(8)), F.lit("0"))
