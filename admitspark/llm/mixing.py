"""Mixing sources by temperature, within a token budget.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (shares as they are) and normalised.  The exponent is bisected
until the mixture reaches a target entropy without repeating any source more
often than allowed.  Weights become token budgets, and budgets become passes
over a source: every pass visits the source's blocks in a new order and the
documents of a block in a new order, and the last pass stops at the budget.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitspark.llm.tables import stored

HALVINGS, STEPS_A_PASS = 24, 4


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _tempered(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """(entropy, largest weight-to-share ratio) of the mixture for each exponent, in one pass."""
    p, found = F.col("share"), []
    for x in exponents:
        found += [F.sum(F.pow(p, F.lit(x))), F.sum(F.pow(p, F.lit(x)) * F.log(p)), F.max(F.pow(p, F.lit(x - 1)))]
    row = shares.agg(*[f.alias(f"_{i}") for i, f in enumerate(found)]).first()
    return [(math.log(row[i]) - x * row[i + 1] / row[i], row[i + 2] / row[i])
            for x, i in zip(exponents, range(0, len(row), 3))]


def _bisect(shares: DataFrame, low: float, high: float, below) -> tuple[float, float]:
    """Close exponents in [low, high] between which ``below(entropy, ratio)`` ceases to hold.

    Each pass over the sources evaluates the midpoints of several halvings.
    """
    for _ in range(HALVINGS // STEPS_A_PASS):
        n = 1 << STEPS_A_PASS
        points = [low + (high - low) * k / n for k in range(1, n)]
        met = [below(*x) for x in _tempered(shares, points)]
        a, b = 0, n
        while b - a > 1:
            middle = (a + b) // 2
            a, b = (middle, b) if met[middle - 1] else (a, middle)
        low, high = low + (high - low) * a / n, low + (high - low) * b / n
    return low, high


def find_exponent(shares: DataFrame, entropy_share: float, repeats: float, most_repeats: int) -> float:
    """Exponent whose mixture has ``entropy_share`` of the highest possible entropy.

    ``repeats`` is budget over available tokens.  A source is seen ``repeats``
    times its weight over its share; where the target would need more than
    ``most_repeats`` the exponent that just keeps to the limit is taken.
    """
    n = shares.count()
    if n < 2:
        return 1.0
    target, (natural, _) = entropy_share * math.log(n), _tempered(shares, [1.0])[0]
    exponent = 1.0 if natural >= target else _bisect(shares, 0.0, 1.0, lambda h, _: h >= target)[0]
    over = lambda _, ratio: ratio * repeats > most_repeats
    if over(*_tempered(shares, [exponent])[0]):
        exponent = 1.0 if repeats >= most_repeats else _bisect(shares, exponent, 1.0, over)[1]
    return exponent


def mix_sources(docs: DataFrame, tokens: Column, *, budget: int | None = None, entropy_share: float = 0.95,
                most_repeats: int = 4, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per use of a document in the mixture.

    Columns: ``id_col``, ``source_col``, ``tokens``, ``epoch`` (0 for the first
    pass) and ``position`` in [0, 1): the place within the source's budget, so
    that rows sorted by it hold every source in its weight from start to end.

    ``budget`` is the total of tokens, by default as many as there are; it is
    lowered to ``most_repeats`` times what exists.  No document is used more
    often than that.  Each source gets its budget to within one document.  A null source is a source of its own; documents
    without tokens take part where they fall, sources without any do not.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              tokens.cast("long").alias("tokens")), "tokens")
    sizes = rows.groupBy("source").agg(F.sum("tokens").alias("has"), F.count("*").alias("n_docs")).where("has > 0")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    shares = stored(sizes.withColumn("share", F.col("has") / F.lit(max(total, 1))), "shares")
    spend = min(total if budget is None else budget, most_repeats * total)
    exponent = find_exponent(shares, entropy_share, spend / max(total, 1), most_repeats)
    scale = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    # Square roots keep both the list of a source's blocks and a block short.
    plan = stored(shares.select(F.col("source").alias("_s"), "has", F.ceil(F.sqrt("n_docs")).alias("n_blocks"),
                                F.least(F.pow("share", F.lit(exponent)) / scale * spend, F.col("has") * most_repeats).alias("gets")), "plan")
    last = F.least(F.greatest(F.ceil(F.col("gets") / F.col("has")), F.lit(1)), F.lit(most_repeats)) - 1
    uses = (rows.join(plan, F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("block", F.pmod(F.xxhash64("id", "epoch", F.lit(seed)), F.col("n_blocks"))))
    place = ["source", "epoch", "block"]
    blocks = uses.groupBy(*place).agg(F.sum("tokens").alias("_size"))
    earlier = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch", F.lit(seed + 1)), "block")
    starts = blocks.select(*[F.col(c).alias(f"_{c}") for c in place],
                           (F.sum("_size").over(earlier) - F.col("_size")).alias("_start"))
    inside = Window.partitionBy(*place).orderBy(F.xxhash64("id", F.lit(seed + 2)), "id")
    at = F.col("epoch") * F.col("has") + F.col("_start") + F.col("_before")
    return (uses.withColumn("_before", F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("epoch") == F.col("_epoch"))
                  & (F.col("block") == F.col("_block")))
            .withColumn("position", at / F.col("gets")).where(at < F.col("gets"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "tokens", "epoch", "position"))
