"""Document quality from the text and from where it was found.

A Bayes model over the combinations of a few text measures gives each
document's evidence.
Sites have a host level and a path level: a host's share of good documents is
shrunk toward the global share, a path's toward its host's, the more the fewer
documents it has. How strongly is estimated from how much the shares differ
(empirical Bayes). A path's share is the prior that a document's own evidence
is added to.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .columns import let, unused_name
from .tables import join_groups

#: Measures of a text and the bounds of their bins.
MEASURES = {"symbols": (0.002, 0.01, 0.03, 0.1), "exclamations": (0.002, 0.01, 0.03, 0.1), "vocabulary": (0.5, 0.6, 0.7, 0.78, 0.85)}
BINS = 1 + max(map(len, MEASURES.values()))
#: Labels that the sum over single measures counts for beside a combination's own.
PRIOR = 2


def _binned(text: Column) -> Column:
    """Bin number of each measure, in the order of MEASURES; null and empty texts are in the bins of ordinary ones."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    values = {
        "symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>{}\\]+", "")) / size,
        "exclamations": F.length(F.regexp_replace(text, "[^!]+", "")) / size,
        "vocabulary": let(words, lambda w: F.log(F.size(F.array_distinct(w)) + F.lit(10)) / F.log(F.size(w) + F.lit(10))),
    }
    # Filters do not share common parts of an expression, so each measure is worked out once by itself.
    bins_below = lambda bounds: lambda value: sum([(value > bound).cast("int") for bound in bounds], F.lit(0))
    return F.array(*[let(values[name], bins_below(bounds)) for name, bounds in MEASURES.items()])


def _fit_evidence(profile: DataFrame) -> list[float]:
    """Log-likelihood ratio of every combination of bins; one row for each combination and label is collected.

    The measures depend on each other, so a combination has the ratio of its own
    labels. The sum of its bins' ratios counts for PRIOR labels more, which
    settles combinations that have few labels or none.
    """
    counts: dict[tuple[int, ...], list[int]] = {}
    for row in profile.where("label is not null").groupBy("bins", "label").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(tuple(row.bins), [0, 0])[0 if row.label else 1] += row.n
    single = []
    for measure in range(len(MEASURES)):
        rows = [[sum(n[side] for bins, n in counts.items() if bins[measure] == b) for side in (0, 1)] for b in range(BINS)]
        good, bad = (sum(r[side] for r in rows) + BINS / 2 for side in (0, 1))
        single.append([math.log((g + 0.5) / good) - math.log((b + 0.5) / bad) for g, b in rows])
    odds = math.log((sum(g for g, _ in counts.values()) + 0.5) / (sum(b for _, b in counts.values()) + 0.5))
    ratios = []
    for bins in product(range(BINS), repeat=len(MEASURES)):
        good, bad = counts.get(bins, (0, 0))
        expected = 1 / (1 + math.exp(-odds - sum(single[m][b] for m, b in enumerate(bins))))
        ratios.append(math.log((good + PRIOR * expected) / (bad + PRIOR * (1 - expected))) - odds)
    return ratios


def _evidence(bins: Column, ratios: list[float]) -> Column:
    place = F.lit(0)
    for measure in range(len(MEASURES)):
        place = place * BINS + F.get(bins, F.lit(measure))
    # Never null: Spark would else look for nulls before a filter on the result, and work out the measures once more for it.
    return F.coalesce(F.get(F.array(*map(F.lit, ratios)), place), F.lit(0.0))


def _probability(share: Column, evidence: Column) -> Column:
    return 1 / (1 + F.exp(-(F.log(share / (1 - share)) + evidence)))


def _shrunk(groups: DataFrame, centre: Column) -> DataFrame:
    """groups (n, good) with their share, shrunk toward the centre.

    The centre counts for as many documents as make the spread of the groups'
    shares what it is (method of moments for binomial shares round a centre).
    """
    away = F.col("good") / F.col("n") - centre
    found = groups.agg(F.sum(F.col("n") * away * away).alias("spread"), F.sum(centre * (1 - centre)).alias("chance"),
                       F.sum(F.col("n") * centre * (1 - centre)).alias("most")).first()
    between = (found.spread - found.chance) / found.most if found.most else 0.0
    weight = min(max((1 - between) / between, 1.0), 1e6) if between > 0 else 1e6
    return groups.withColumn("share", (F.col("good") + weight * centre) / (F.col("n") + weight))


def rate_documents(documents: DataFrame, labels: DataFrame, host: Column, path: Column, id_column: str = "doc_id",
                   text: str = "text", into: str = "quality", threshold: float = 0.5) -> DataFrame:
    """documents with a struct column `into`: evidence, site_share, probability and good (probability at least `threshold`).

    labels has (id, quality 0 or 1) for some documents; if an id repeats, the
    best label counts. Documents without a label count for their site by their
    own evidence. host and path are columns of documents; null is a site of its
    own. Null and empty texts have the evidence of ordinary ones. Without
    labels all evidence is 0 and every document is good. A column `into` is
    replaced; all others stay.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.groupBy(F.col(id_column).alias("id")).agg(F.max(F.col("quality").cast("bigint")).alias("label"))
    site = (F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    profile = (documents.select(F.col(id_column).alias("id"), *site, _binned(F.col(text)).alias("bins"))
               .join(known, "id", "left").groupBy("host", "path", "bins", "label").agg(F.count("*").alias("n")).checkpoint())
    ratios = _fit_evidence(profile)
    labelled = profile.where("label is not null").agg(F.sum(F.col("n") * F.col("label")).alias("good"), F.sum("n").alias("n")).first()
    overall = F.lit(((labelled.good or 0) + 1.0) / ((labelled.n or 0) + 1.5))

    good = F.coalesce(F.col("label").cast("double"), _probability(overall, _evidence(F.col("bins"), ratios)))
    paths = profile.groupBy("host", "path").agg(F.sum("n").alias("n"), F.sum(F.col("n") * good).alias("good"))
    hosts = _shrunk(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")), overall)
    paths = paths.join(hosts.select("host", F.col("share").alias("host_share")), "host")
    paths = _shrunk(paths, F.col("host_share"))

    names = [unused_name(documents, name) for name in ("site_host", "site_path", "site_share", "site_size")]
    sites = paths.select(F.col("host").alias(names[0]), F.col("path").alias(names[1]), F.col("share").alias(names[2]), F.col("n").alias(names[3])).checkpoint()
    total = profile.agg(F.sum("n")).first()[0] or 0
    rows = documents.withColumns({names[0]: site[0], names[1]: site[1]})
    # At most 1000 sites have a thousandth of all documents; their documents are not brought together.
    placed = join_groups(rows, sites, names[:2], F.col(names[3]) * 1000 >= total)
    evidence, share = _evidence(_binned(F.col(text)), ratios), F.coalesce(F.col(names[2]), overall)
    probability = _probability(share, evidence)
    return placed.withColumn(into, F.struct(evidence.alias("evidence"), share.alias("site_share"), probability.alias("probability"),
                                            (probability >= threshold).alias("good"))).drop(*names)
