"""Mixing documents so that the token totals of their domains match target weights.

A document need not belong to one domain: a classifier learned from a labelled table
says how likely each domain is, and its tokens count in that proportion. All steps are
DataFrame operations.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadprep.llm.training import labelled_sample
from roadprep.session import checkpoint

#: Terms that the classifier looks for.
TERMS = 1_000

#: Symbols that are terms of their own where they follow a word or stand alone.
SYMBOLS = "!#$%&*+<=>@^|~"
_SPLIT_OFF = "\t\n\r\v\f.,;:?\"'()[]{}-_/\\" + SYMBOLS

#: Score from which on a term tells domains apart; those below mostly follow the length of texts.
TELLING = 25.0

#: How many times more common a term must be in a domain than in any other to be typical of it.
TYPICAL = 5.0

#: Most rounds of the fit, and the missed share of all tokens at which it has settled.
ROUNDS, SETTLED = 100, 2e-4

#: Missed share of all tokens from which on the caller is warned.
MISSED = 2e-3

#: Rounds after which the rates are stored, and a total that brought no progress is lowered.
KEPT_ROUNDS = 8

#: Factor by which a total that cannot be reached is lowered.
LOWERED = 0.97


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float],
                 max_rate: float = 1.0, total_tokens: float | None = None, leading: str | None = None) -> DataFrame:
    """The rate at which to draw every document so that domains reach their target weights.

    ``labels`` has doc_id and domain for some documents. ``targets`` gives the wanted share
    of tokens of each domain; domains that are not named or have no labelled document
    are left out of both. ``total_tokens`` defaults to the most that can be
    drawn without going over ``max_rate`` or missing a target. The rates, between 0 and
    ``max_rate``, minimise the squared distance between expected domain totals and
    targets, by projected gradient steps from a rate of ``max_rate`` for all. A warning
    tells if they stay away from the targets by more than ``MISSED``.

    With a ``leading`` domain the total is that of which this domain, drawn at
    ``max_rate``, is the wanted share. The other targets are then upper limits: a domain
    with less takes nothing from the others, and one that keeps its limit among the
    labelled documents is left out. If the leading domain has no labelled document or no
    tokens, every rate is ``max_rate``.

    Returns doc_id, tokens (words separated by white space), likelihoods (domain to
    probability) and rate. Rows that share a doc_id, NULL included, are one document.
    Other columns are ignored. Without any usable label every rate is ``max_rate``.
    """
    memberships, domains = domain_memberships(documents, labels, targets, leading)
    likely = [F.col(f"likely_{number}") for number in range(len(domains))]
    if leading is None or leading in domains:
        rated = fit_rates(memberships, likely, [targets[name] for name in domains], max_rate, total_tokens,
                          None if leading is None else domains.index(leading))
    else:
        rated = memberships.withColumn("rate", F.lit(float(max_rate)))
    pairs = [item for name, column in zip(domains, likely) for item in (F.lit(name), column)]
    likelihoods = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")
    return rated.select("doc_id", "tokens", likelihoods.alias("likelihoods"), "rate")


def draw_documents(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Each document as often as its rate says, with its own columns.

    A rate of 2.3 gives two copies, and a third in three of ten cases, decided by a
    hash of doc_id and ``seed``.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    drawn = rates.select(F.col("doc_id").alias("__drawn_id"),
                         F.floor(F.col("rate") + chance).cast("int").alias("__copies")).filter("`__copies` > 0")
    own = [F.col(f"`{name}`") for name in documents.columns]
    return (documents.join(drawn, F.col("doc_id").eqNullSafe(F.col("__drawn_id")))
            .select(*own, F.explode(F.sequence(F.lit(1), "__copies")).alias("__copy")).select(*own))


def document_terms(text: Column) -> tuple[Column, Column]:
    """Number of words, and the distinct terms: lower-case words, symbol runs and how much the text repeats itself."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.translate(F.lower(text), _SPLIT_OFF, " " * len(_SPLIT_OFF)), " "), lambda word: word != "")
    symbols = F.split(text, "[^" + SYMBOLS.replace("^", r"\^").replace("&", r"\&") + "]+")
    distinct = F.array_distinct(words)
    length = F.floor(F.log2(F.size(words) + F.lit(1)))
    variety = F.floor(10 * F.size(distinct) / F.greatest(F.size(words), F.lit(1)))
    shape = F.concat_ws(" ", F.lit("variety"), length, variety)
    return F.size(words), F.array_union(distinct, F.array_append(symbols, shape))


def domain_memberships(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float],
                       leading: str | None = None) -> tuple[DataFrame, list[str]]:
    """doc_id, tokens and likely_0, likely_1, ... for the domains, as a checkpointed table.

    The classifier is naive Bayes over the presence of the terms that tell the sampled
    domains apart best. It learns from a bounded sample (see ``training``). With a
    ``leading`` domain, those that the sample has no more of than wanted are left out: a
    few examples would not tell them from long texts of other domains.
    """
    labels = labels.filter(F.col("domain").isin([name for name, weight in targets.items() if weight > 0]))
    tokens, terms = document_terms(F.col("text"))
    sample = checkpoint(labelled_sample(documents, labels, F.col("domain"))
                        .select("label", tokens.alias("tokens"), terms.alias("terms")))
    totals = sample.groupBy("label").agg(F.count("*"), F.sum("tokens")).collect()
    sizes, held = {name: size for name, size, _ in totals}, {name: amount / targets[name] for name, _, amount in totals}
    if leading in sizes:
        sizes = {name: size for name, size in sizes.items() if name == leading or held[name] > held[leading]}
        sample = sample.filter(F.col("label").isin(list(sizes)))
    domains = sorted(sizes)
    found = documents.select("doc_id", tokens.alias("tokens"), terms.alias("terms"))
    if not domains:
        return checkpoint(found.groupBy("doc_id").agg(F.max("tokens").alias("tokens"))), domains
    total = sum(sizes.values())
    counts = [F.count_if(F.col("label") == name).alias(f"in_{number}") for number, name in enumerate(domains)]
    excess = sum((F.col(f"in_{number}") - F.col("every") * (sizes[name] / total)) ** 2 / sizes[name]
                 for number, name in enumerate(domains))
    chosen = (sample.select("label", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.count("*").alias("every"), *counts)
              .where(excess / F.col("every") * total >= TELLING)
              .orderBy((excess / F.col("every")).desc(), "term").limit(TERMS).collect())
    found_in = {row["term"]: [row[f"in_{number}"] for number in range(len(domains))] for row in chosen}
    # A term of its own for each domain: that a text has any of the terms which are typical of it.
    marks = [[term for term, found in found_in.items() if _typical(found, list(map(sizes.get, domains)), number)]
             for number in range(len(domains))]
    # Terms that are merely a little more common somewhere follow the language and length of texts.
    found_in = {term: found for term, found in found_in.items() if any(term in some for some in marks)}
    any_mark = [F.arrays_overlap("terms", F.array(*map(F.lit, some)).cast("array<string>")) for some in marks]
    with_marks = sample.select("label", *(column.alias(f"any_{number}") for number, column in enumerate(any_mark)))
    marked = with_marks.agg(*(F.count_if(F.col(f"any_{mark}") & (F.col("label") == name)).alias(f"{mark}_{number}")
                              for mark in range(len(domains)) for number, name in enumerate(domains))).first()
    for mark in range(len(domains)):
        found_in[f"any {mark}"] = [marked[f"{mark}_{number}"] for number in range(len(domains))]
    rows, start = [], [math.log(sizes[name] / total) for name in domains]
    for term, found_of in found_in.items():
        shares = [(count + 0.5) / (sizes[name] + 1) for count, name in zip(found_of, domains)]
        start = [value + math.log(1 - share) for value, share in zip(start, shares)]
        rows.append((term, *(math.log(share / (1 - share)) for share in shares)))
    names = [f"weight_{number}" for number in range(len(domains))]
    weights = documents.sparkSession.createDataFrame(rows, ", ".join(["term string", *(f"{x} double" for x in names)]))
    known = F.array(*map(F.lit, found_in))
    extra = F.array_compact(F.array(*(F.when(column, f"any {mark}") for mark, column in enumerate(any_mark))))
    sums = (found.select("doc_id", "tokens", F.explode_outer(F.concat(F.array_intersect("terms", known), extra)).alias("term"))
            .join(F.broadcast(weights), "term", "left").groupBy("doc_id")
            .agg(F.max("tokens").alias("tokens"),
                 *((F.coalesce(F.sum(name), F.lit(0.0)) + value).alias(name) for name, value in zip(names, start))))
    highest = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    odds = [F.exp(F.col(name) - highest) for name in names]
    whole = sum(odds[1:], odds[0])
    return checkpoint(sums.select("doc_id", "tokens", *((part / whole).alias(f"likely_{number}")
                                                        for number, part in enumerate(odds)))), domains


def _typical(found: list[int], sizes: list[int], number: int) -> bool:
    """Whether a term found so often in each domain's documents is far more common in one of them."""
    shares = [(count + 0.5) / (size + 1) for count, size in zip(found, sizes)]
    return all(shares[number] >= TYPICAL * share for other, share in enumerate(shares) if other != number)


def fit_rates(memberships: DataFrame, likely: list[Column], weights: list[float], max_rate: float,
              total_tokens: float | None = None, leading: int | None = None) -> DataFrame:
    """The memberships with the rate of each row.

    Rates start at ``max_rate``. Each round sums the expected tokens of the domains over all
    documents and moves every rate against the gradient: by the domains' excess, relative
    to what they hold, in proportion to the document's membership. Rates that leave the
    allowed range return to its edge. No domain is asked for more than it holds: a scarce
    one would otherwise raise the rates of all documents that resemble it a little.

    A total that the memberships cannot give without missing a target is lowered step by
    step; one that the caller gave stays, and a warning tells by how much a target is missed.
    """
    top = F.lit(float(max_rate))
    table = memberships.withColumn("rate", top)
    if not likely:
        return table
    held = _totals(table, likely, top)
    weights = [weight / sum(weights) for weight in weights]
    given = bool(total_tokens) or leading is not None
    if leading is not None:
        total_tokens = held[leading] / weights[leading]
    elif not given:
        total_tokens = min(amount / weight for amount, weight in zip(held, weights))
    if not total_tokens:
        return table
    now, rate, before = held, F.col("rate"), math.inf
    for number in range(1, ROUNDS + 1):
        gaps = [amount - min(most, total_tokens * weight) for amount, most, weight in zip(now, held, weights)]
        miss = max(map(abs, gaps)) / total_tokens
        if miss <= SETTLED:
            break
        change = sum((part * (max_rate * gap / (most or 1.0)) for part, gap, most in zip(likely, gaps, held)), F.lit(0.0))
        rate = F.least(top, F.greatest(F.lit(0.0), rate - change))
        if number % KEPT_ROUNDS == 0:
            table, rate = checkpoint(table.withColumn("rate", rate)), F.col("rate")
            if miss > before / 2:
                if given:
                    break
                total_tokens *= LOWERED
            before = miss
        now = _totals(table, likely, rate)
    if miss > MISSED and leading is None:
        warnings.warn(f"the documents miss a target share by {miss:.4f} of {total_tokens:.0f} tokens", stacklevel=2)
    return table.withColumn("rate", rate)


def _totals(table: DataFrame, likely: list[Column], rate: Column) -> list[float]:
    return [amount or 0.0 for amount in table.agg(*(F.sum(F.col("tokens") * rate * part) for part in likely)).first()]
