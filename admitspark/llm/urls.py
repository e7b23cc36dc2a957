"""URL filtering by rules and by two character language models.

Rules name a host, with all its subdomains, and the start of a path; the
longest that fits decides.  URLs that a rule decides also teach two smoothed
variable-order Markov models over characters, one of accepted and one of
rejected URLs; they read all of a URL after its scheme.  Other URLs are judged by the difference of their mean
log-likelihoods, against a threshold calibrated on ruled URLs that the models
have not seen.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitspark.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
ORDER = 6                  # a character is predicted from up to five before it
SMOOTHING = 2.0            # weight of the next shorter context
FOLDS = 5                  # one fold of the ruled URLs calibrates the threshold
BINS = 100                 # threshold steps per unit of log-likelihood
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rest_of(url: Column) -> Column:
    """Query string and fragment; all of a URL without ``://``."""
    after = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)$", 1)
    return F.coalesce(F.when(F.contains(url, F.lit("://")), after).otherwise(url), F.lit(""))


def ruled(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest fitting rule, or nulls; rules read like ``example.org/es/``."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):      # the last, so longest, is asked first
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _character_runs(frame: DataFrame) -> DataFrame:
    """One row per character of host, path and rest, with the characters before it.

    The rest starts afresh, so that a query string isn't held against a path
    that was known without one.
    """
    def runs(part: Column, start: str) -> Column:
        text = F.concat(F.lit(start * (ORDER - 1)), part, F.lit("\x03"))
        return F.transform(F.sequence(F.lit(1), F.length(part) + 1), lambda i: F.substring(text, i, F.lit(ORDER)))

    return frame.withColumn("run", F.explode(F.concat(runs(F.concat("host", "path"), "\x02"), runs(F.col("rest"), "\x04"))))


def _log_ratios(runs: DataFrame) -> DataFrame:
    """``run`` and its log-likelihood ratio, for every run in the table.

    Counts of shorter contexts are sums over longer ones, so every run has a
    row at each length and unseen ones fall back on shorter contexts.
    """
    counts = [runs]
    for _ in range(ORDER - 1):
        counts.append(counts[-1].groupBy(F.expr("substring(run, 2)").alias("run")).agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    smoothed = None
    for level in reversed(counts):
        context = F.expr("left(run, length(run) - 1)")
        totals = level.groupBy(context.alias("_c")).agg(F.sum("a").alias("_na"), F.sum("b").alias("_nb"))
        level = level.join(totals, context == F.col("_c"))
        if smoothed is None:
            level = level.withColumn("_pa", F.lit(1 / 256)).withColumn("_pb", F.lit(1 / 256))
        else:
            level = level.join(smoothed, F.expr("substring(run, 2)") == F.col("_s"))
        chance = lambda n, p, total: (F.col(n) + SMOOTHING * F.col(p)) / (F.col(total) + SMOOTHING)
        level = level.select("run", chance("a", "_pa", "_na").alias("_pa"), chance("b", "_pb", "_nb").alias("_pb"))
        smoothed = level.withColumnRenamed("run", "_s")
    return level.select("run", (F.log("_pa") - F.log("_pb")).alias("ratio"))


def _threshold(known: DataFrame) -> float:
    """The score nearest to 0 that separates both verdicts about as well as any; 0 if one is missing.

    About as well is within one standard error of the best, so that a few odd URLs don't move it.
    """
    rows = (known.groupBy(F.floor(F.col("score") * BINS).alias("bin"))
            .agg(F.sum((F.col("verdict") == ALLOW).cast("long")), F.sum((F.col("verdict") == BLOCK).cast("long")))
            .orderBy("bin").collect())                          # as many rows as bins that scores can reach
    good, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not good or not bad:
        return 0.0
    found, lost, caught, below = [], 0, 0, rows[0][0] - 1
    for r in rows:                                              # if scores from this bin on are allowed
        low, high = (below + 1) / BINS, r[0] / BINS
        kept_rate, caught_rate = (good - lost + 1) / (good + 2), (caught + 1) / (bad + 2)
        error = math.sqrt(kept_rate * (1 - kept_rate) / good + caught_rate * (1 - caught_rate) / bad)
        found.append((caught / bad - lost / good, error, 0.0 if low <= 0 <= high else (low + high) / 2))
        lost, caught, below = lost + r[1], caught + r[2], r[0]
    best, error, _ = max(found)
    return min((at for right, _, at in found if right >= best - error), key=abs)


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per URL: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``score`` is the difference of mean log-likelihoods, above the threshold
    for URLs like accepted ones.  Without ``://``, host and path are empty and the
    whole text is scored; null counts as an empty text.  Rows that agree in id and URL give one row.  Where rules
    decide no URL of one kind, all other URLs score against a flat model.
    """
    url = F.col(url_col)
    rule, verdict = ruled(F.col("host"), F.col("path"), rules)
    rows = (pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          rest_of(url).alias("rest"))
            .withColumn("rule", rule).withColumn("known", verdict)
            .withColumn("learn", F.pmod(F.xxhash64("host", "path"), F.lit(FOLDS)) != 0))
    runs = _character_runs(rows)
    count = lambda kind: F.sum((F.col("learn") & F.col("known").eqNullSafe(F.lit(kind))).cast("long"))
    ratios = stored(_log_ratios(stored(runs.groupBy("run").agg(count(ALLOW).alias("a"), count(BLOCK).alias("b")), "runs")), "ratios")
    scored = stored(runs.join(ratios, "run").groupBy("id", "host", "path", "rest", "rule", "known", "learn")
                    .agg(F.avg("ratio").alias("score")), "scores")
    least = _threshold(scored.where("known IS NOT NULL AND NOT learn").select("score", F.col("known").alias("verdict")))
    judged = F.when(F.col("score") >= least, ALLOW).otherwise(BLOCK)
    return scored.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("known", judged).alias("verdict"), "score")
