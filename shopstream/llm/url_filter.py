"""Allow or block URLs: by rules first, else by two character language models.

One smoothed variable-order Markov model is learned from accepted URLs and one
from rejected URLs.  A URL's score is the difference of its log-likelihoods
under both, divided by its length; it is allowed from a threshold on that
divides labelled URLs best which the models did not learn from.

A context counts with its next character only if the two make up a fixed share
of all learned characters, so contexts are as long as the data supports and the
models hold at most ``(ORDER + 1) / LEAST_SHARE`` entries at any corpus size.
They travel as one constant of the plan, about a megabyte at most, so every task
scores URLs where they are, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

# Longest context in characters.
ORDER = 4
LEAST_SHARE = 1 / 5_000
# Observations that the next shorter context counts for.
SMOOTHING = 2.0
# Characters that a model without any observation spreads its likelihood over.
ALPHABET = 65_536
# Slots of the lookup table, so that each holds a few entries.
SLOTS = 4096
# One in so many labelled URLs sets the threshold instead of teaching the models.
CALIBRATION_STEP = 5
# Scores are told apart to this many decimals when the threshold is chosen.
SCORE_DECIMALS = 2
HIGHEST_SCORE = 20.0

ALLOW, BLOCK = "allow", "block"

# Stands before a URL's first character.
_START = "\u0002"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TABLE = "array<map<string, struct<ratio: double, left: double>>>"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """What to do with the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without a ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path with its leading slash; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``text`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<text: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.text), rule.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judged_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to every row.

    The URLs that a rule decides teach the models, which decide the others.
    A null or empty URL has score 0, as has every URL if no rule fits any.
    Existing columns of these names are replaced; repeated rows stay.
    """
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    rule = longest_rule(host_of(text), path_of(text), rules)
    labelled = pages.select(text.alias("url"), rule["verdict"].alias("verdict")).where("verdict is not null")
    labelled = labelled.select("url", (F.col("verdict") == ALLOW).alias("accepted"))
    calibrates = F.crc32("url") % CALIBRATION_STEP == 0
    models = learn_models(labelled.where(~calibrates))
    threshold = best_threshold(labelled.where(calibrates).select("accepted", likelihood_difference(F.col("url"), models).alias("score")))
    added = {
        "host": host_of(text), "path": path_of(text), "rule": rule["text"], "score": likelihood_difference(text, models),
    }
    by_models = F.when(F.col("score") >= F.lit(threshold), ALLOW).otherwise(BLOCK)
    rest = [F.col(f"`{name}`") for name in pages.columns if name not in {*added, "verdict"}]
    found = pages.select(*rest, *[column.alias(name) for name, column in added.items()], rule["verdict"].alias("_decided"))
    return found.withColumn("verdict", F.coalesce("_decided", by_models)).drop("_decided")


def learn_models(labelled: DataFrame) -> str:
    """Both models as the JSON text of one lookup table, from rows of ``url`` and ``accepted``.

    An entry's ``ratio`` is the log-likelihood difference of its last character
    after the others, and ``left`` that of leaving it, as a context, for a shorter one.
    """
    ending = labelled.select(F.col("accepted").cast("int").alias("accepted"), F.explode(_recent("url")).alias("recent"))
    suffixes = F.explode(F.array(*[F.right("recent", F.lit(size)) for size in range(1, ORDER + 2)]))
    counts = stored(
        ending.select("accepted", suffixes.alias("gram")).groupBy("gram")
        .agg(F.sum("accepted").alias("yes"), F.sum(1 - F.col("accepted")).alias("no"))
        .withColumns({"size": F.length("gram"), "context": F.expr("left(gram, length(gram) - 1)"), "shorter": F.expr("substring(gram, 2)")})
    )
    characters = counts.where("size = 1").agg(F.sum(F.col("yes") + F.col("no"))).first()[0] or 0
    frequent = F.col("yes") + F.col("no") >= LEAST_SHARE * characters
    # What a context leaves to the next shorter one: the smoothing, and the characters seen too rarely after it.
    total = {f"{side}_total": F.sum(side) + SMOOTHING for side in ("yes", "no")}
    left = {f"{side}_left": F.sum(F.when(~frequent, F.col(side)).otherwise(0)) + SMOOTHING for side in ("yes", "no")}
    contexts = counts.groupBy("context").agg(*[column.alias(name) for name, column in (total | left).items()], F.max(frequent).alias("used")).where("used")
    share = lambda side: F.col(f"{side}_left") / F.col(f"{side}_total")
    known = counts.where(frequent).join(contexts, "context")
    levels = [known.where("size = 1").withColumns({f"{side}_lower": F.lit(1 / ALPHABET) for side in ("yes", "no")})]
    for size in range(1, ORDER + 2):
        likely = {f"{side}_likely": F.col(side) / F.col(f"{side}_total") + share(side) * F.col(f"{side}_lower") for side in ("yes", "no")}
        levels[-1] = levels[-1].withColumns(likely)
        if size <= ORDER:
            lower = levels[-1].select(F.col("gram").alias("shorter"), F.col("yes_likely").alias("yes_lower"), F.col("no_likely").alias("no_lower"))
            levels.append(known.where(F.col("size") == size + 1).join(lower, "shorter"))
    log_ratio = lambda yes, no: F.log(yes) - F.log(no)
    seen = reduce(DataFrame.unionByName, [rows.select("gram", log_ratio(F.col("yes_likely"), F.col("no_likely")).alias("ratio")) for rows in levels])
    unseen = contexts.select(F.col("context").alias("gram"), log_ratio(share("yes"), share("no")).alias("left"))
    entry = F.struct("gram", F.struct("ratio", "left"))
    slots = seen.join(unseen, "gram", "full").groupBy(_slot(F.col("gram")).alias("slot")).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    every = labelled.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot")).join(slots, "slot", "left")
    table = F.array_sort(F.collect_list(F.struct("slot", "entries")))
    return every.agg(F.to_json(F.transform(table, lambda slot: F.map_from_entries(slot["entries"])))).first()[0]


def likelihood_difference(url: Column, models: str) -> Column:
    """Log-likelihood under the accepted URLs' model less that under the rejected ones', per character."""

    def character(recent: Column, table: Column) -> Column:
        """The difference for the last of the ``recent`` characters, from the longest context that knows it."""
        found = F.coalesce(_entry(table, F.lit(""))["left"], F.lit(0.0))
        for size in range(1, ORDER + 2):
            gram = F.right(recent, F.lit(size))
            if size > 1:
                found = F.coalesce(_entry(table, F.left(gram, F.lit(size - 1)))["left"], F.lit(0.0)) + found
            found = F.coalesce(_entry(table, gram)["ratio"], found)
        return found

    total = _with(F.from_json(F.lit(models), _TABLE), lambda table: F.aggregate(_recent(url), F.lit(0.0), lambda sum_, recent: sum_ + character(recent, table)))
    return total / F.greatest(F.length(url), F.lit(1))


def best_threshold(scored: DataFrame) -> float:
    """The score from which on to accept so that most of either kind are told apart; 0 if one kind is missing.

    Only counts per rounded score reach the driver, a few thousand at most.
    """
    place = F.round(F.greatest(F.least("score", F.lit(HIGHEST_SCORE)), F.lit(-HIGHEST_SCORE)), SCORE_DECIMALS)
    rows = scored.groupBy(place.alias("place")).agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")).orderBy("place").collect()
    yes, no = sum(row.yes for row in rows), sum(row.no for row in rows)
    if not yes or not no:
        return 0.0
    best, kept, dropped, before = (-1.0, 0.0), yes, 0, -HIGHEST_SCORE
    for row in rows:
        # Halfway between two neighbouring scores, so that unseen URLs near either fall on its side.
        threshold = (before + row.place) / 2
        best = max(best, (kept / yes + dropped / no, threshold), key=lambda found: (round(found[0], 9), -abs(found[1])))
        kept, dropped, before = kept - row.yes, dropped + row.no, row.place
    return best[1]


def _recent(url: Column | str) -> Column:
    """At each character of a URL, it and the ``ORDER`` characters before it."""
    characters = F.regexp_extract_all(F.concat(F.lit(_START * ORDER), url), F.lit("(?s)."), F.lit(0))
    places = lambda found: F.when(F.size(found) > ORDER, F.sequence(F.lit(1), F.size(found) - ORDER)).otherwise(F.array().cast("array<int>"))
    return _with(characters, lambda found: F.transform(places(found), lambda at: F.array_join(F.slice(found, at, ORDER + 1), "")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _slot(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(SLOTS))


def _entry(table: Column, gram: Column) -> Column:
    return F.try_element_at(F.get(table, _slot(gram)), gram)
