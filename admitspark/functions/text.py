"""Text expressions for scraped values: stripping, URL parameters, headings."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitspark.schemas import PHASE_SUFFIX

# Every character Python's str.strip() treats as white space (tabs, line
# breaks, no-break spaces, the Unicode space separators).  Spark's trim()
# removes only U+0020, so stripping scraped cells needs the full set.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c) -> Column:
    """NULL for the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strip_text(c) -> Column:
    """Strip Unicode white space from both ends; an empty result is NULL."""
    return nullif_empty(F.btrim(_col(c), F.lit(WHITESPACE)))


DIGEST = ["_high", "_low"]


def text_digest(*columns) -> list[Column]:
    """The columns ``DIGEST``: twelve bytes that stand for these texts together; NULL and empty texts differ.

    Joining and grouping by them moves less than the texts themselves.  Two of
    a billion different texts share theirs with a chance of one in 10^10.
    """
    texts = [_col(c) for c in columns]
    parts = [*texts, *[c.isNull() for c in texts]]
    return [F.xxhash64(*parts).alias("_high"), F.hash(*parts).alias("_low")]


def url_param(url, key: str) -> Column:
    """Text after the last ``key=`` in ``url`` up to the next '&'.

    Without ``key=`` the result is the URL up to its first '&', which is
    what splitting on the key and then on '&' gives.
    """
    return F.substring_index(F.substring_index(_col(url), f"{key}=", -1), "&", 1)


def heading_segment(c, sep: str = " - ", index: int = 1) -> Column:
    """The ``index``-th (0-based) ``sep``-separated segment, NULL if absent."""
    return F.get(F.split(_col(c), _regex_literal(sep)), index)


def phase_label(n) -> Column:
    """'<n>ª fase' for a phase number."""
    return F.concat(_col(n).cast("string"), F.lit(PHASE_SUFFIX))


def phase_number(c) -> Column:
    """The number n of a '<n>ª fase' label, NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+ª fase$"),
                  F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("int"))


def _regex_literal(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch)
    return "".join(out)
