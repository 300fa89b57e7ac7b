"""City key: the join key between the fact and the city dimension."""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def city_key(city: Column | str, country: Column | str) -> Column:
    """``lower(city + '_' + country)`` with every space turned into ``_``.

    A null part is written as ``None``, so a null country gives a key ending in
    ``_none``. Nothing is trimmed or folded: ``New York``, ``NEW YORK`` and
    ``new_york`` with ``US`` all give ``new_york_us``, which is how the key rule
    merges spellings. ``lower`` applies full Unicode case rules.
    """
    city = F.col(city) if isinstance(city, str) else city
    country = F.col(country) if isinstance(country, str) else country
    joined = F.concat_ws(
        "_", F.coalesce(city, F.lit("None")), F.coalesce(country, F.lit("None"))
    )
    return F.lower(F.replace(joined, F.lit(" "), F.lit("_")))


@cache
def special_folds() -> dict[str, str]:
    """Lower-case characters that Unicode case folding still changes, such as sharp s to ``ss``."""
    return {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c == c.lower() and c != c.casefold()}


def casefold(text: Column | str) -> Column:
    """Full Unicode case folding of a text; only texts beyond ASCII are looked at character by character."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    folds = F.str_to_map(F.lit(",".join(f"{c}:{folded}" for c, folded in special_folds().items())), F.lit(","), F.lit(":"))
    folded = F.array_join(F.transform(F.split(lower, ""), lambda c: F.coalesce(folds[c], c)), "")
    return F.when(lower.rlike(r"[^\x00-\x7F]"), folded).otherwise(lower)
