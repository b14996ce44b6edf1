"""Text analysis for the search index, as array-valued Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftnet.functions.text import empty_strings

# Each Han character alone, or a maximal run of other letters, digits and underscores.
DEFAULT_TOKEN = r"\p{IsHan}|[[\p{L}\p{N}_]&&[^\p{IsHan}]]+"
HAN_RUN = r"\p{IsHan}+"
MAX_GRAM = 4




def default_tokens(text: Column) -> Column:
    """Lower-cased words, with one token per Han character."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(DEFAULT_TOKEN), 0), empty_strings())


def han_grams(text: Column, max_gram: int = MAX_GRAM) -> Column:
    """Every run of 1 to ``max_gram`` consecutive Han characters inside a Han run."""
    runs = F.coalesce(F.regexp_extract_all(text, F.lit(HAN_RUN), 0), empty_strings())

    def grams(run: Column) -> Column:
        n = F.length(run)
        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(max_gram), n - i + 1)), lambda k: F.substring(run, i, k)),
            )
        )

    return F.flatten(F.transform(runs, grams))


def over_elements(values: Column, analyse) -> Column:
    """Analyse each array element and concatenate the tokens; null gives no tokens."""
    return F.coalesce(F.flatten(F.transform(values, analyse)), empty_strings())
