"""Production-type patterns that roll unit generation up into sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source name -> lower-case substrings of the production type that count
# toward it.  A type counts once for every source it matches, so
# "Fossil Coal-derived gas" counts toward both coal and gas.
SOURCE_PATTERNS: dict[str, tuple[str, ...]] = {
    "wind": ("wind",),
    "solar": ("solar",),
    "coal": ("hard coal", "brown coal", "lignite", "coal"),
    "gas": ("fossil gas", "gas"),
    "hydro": ("hydro",),
}

DEFAULT_SOURCES = ("wind", "solar", "coal", "gas", "hydro")


def normalize_type(psr_type: str | Column) -> Column:
    """Production type trimmed, inner spaces collapsed and lower-cased."""
    c = F.col(psr_type) if isinstance(psr_type, str) else psr_type
    return F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))


def matches_source(normalized_type: Column, source: str) -> Column:
    """True when a normalized production type counts toward ``source``."""
    if source not in SOURCE_PATTERNS:
        raise ValueError(
            f"unknown generation source {source!r}; known: {sorted(SOURCE_PATTERNS)}"
        )
    cond = None
    for pattern in SOURCE_PATTERNS[source]:
        term = normalized_type.contains(pattern)
        cond = term if cond is None else (cond | term)
    return cond
