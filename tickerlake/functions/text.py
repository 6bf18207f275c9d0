"""Text expressions: title casing and exchange-house labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters and decimal digits; everything else
# (spaces, hyphens, underscores, symbols) is a separator kept as written.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_WORD_START = r"^[\p{L}\p{Nd}]"

# Labels of the two exchange houses the dashboard knows by name, and the
# suffix every other house gets after its title-cased name.
FX_LABELS = {
    "oficial": "Dólar oficial (Bolivia)",
    "binance": "Dólar paralelo / Binance (Bolivia)",
}
FX_LABEL_SUFFIX = " (Bolivia)"


def title_case(text: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Unlike Spark's ``initcap``, which only starts a word after a space, a word
    here starts after any character that is not a letter or digit, so
    ``casa-de_cambio`` becomes ``Casa-De_Cambio``.  Separators are untouched.
    """
    pieces = F.regexp_extract_all(text, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_WORD_START),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def fx_label(casa: Column, labels: dict[str, str] | None = None, suffix: str = FX_LABEL_SUFFIX) -> Column:
    """Display label of an exchange house: a fixed name for known houses,
    otherwise its title-cased name followed by ``suffix``.  Houses compare
    exactly, so ``Binance`` and `` binance`` are not ``binance``."""
    labels = FX_LABELS if labels is None else labels
    expr = None
    for house, label in labels.items():
        cond = casa == F.lit(house)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.concat(title_case(casa), F.lit(suffix))
    return fallback if expr is None else expr.otherwise(fallback)
