"""Rule-based text quality: one table of thresholds, compiled into one projection.

All measures come from Spark's own functions on the row's own text, so the job
is a scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let, unused_name

BLANKS = r"[\x20\x09-\x0D]+"
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
              "der", "die", "das", "und", "ein", "nicht", "ist", "mit",
              "le", "la", "les", "de", "et", "que", "un", "en", "des",
              "el", "los", "las", "y", "una", "por", "con")
#: (rule, measure a, measure b, least, most): a text fails if a / b is outside these; a rule without b tests a itself.
RULES = (
    ("too few words", "n_words", None, 50, None),
    ("repeated phrases", "n_repeat_words", "n_words", None, 0.5),
    ("word length", "word_chars", "n_words", 2, 15),
    ("symbols", "n_symbols", "n_words", None, 0.5),
    ("repeated lines", "n_dup_lines", "n_lines", None, 0.7),
    ("stop words", "n_stop_words", "n_words", 0.005, None),
)
BASE_RULES = ("too few words", "repeated phrases")


def _repeated_words(words: Column, window: int = 3) -> Column:
    """Words inside a window that occurs twice or more; windows are compared by 64-bit hash."""
    def hashed(at: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, at + k) for k in range(window)]).alias("hash"), at.alias("at"))

    def twins(ordered: Column) -> Column:
        same = lambda x, at: F.coalesce(F.get(ordered, at)["hash"] == x["hash"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    def covered(done: Column, at: Column) -> Column:
        return F.struct((done["n"] + window - F.greatest(F.lit(0), done["end"] - at)).alias("n"), (at + window).alias("end"))

    ordered = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - window), hashed))
    starts = F.sort_array(F.transform(let(ordered, twins), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.when(F.size(words) < window, 0).otherwise(F.aggregate(starts, start, covered, lambda done: done["n"]))


def text_measures(text: Column) -> Column:
    """Struct of the counts that RULES names, as bigint; a null text has no words and one line."""
    def measures(t: Column) -> Column:
        def of(words: Column) -> Column:
            lines = F.split(t["text"], "\n", -1)
            with_words = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.length(F.regexp_replace(t["text"], r"[^#*$%&|<>]+", "")),
                "n_lines": F.size(lines),
                "n_dup_lines": let(with_words, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
                "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
                "n_repeat_words": _repeated_words(words),
            }
            return F.struct(*[count.cast("bigint").alias(name) for name, count in counts.items()])

        return let(F.array_remove(F.split(t["text"], BLANKS), ""), of)

    return let(F.struct(F.coalesce(text, F.lit("")).alias("text")), measures)


def _fails(measures: Column, a: str, b: str | None, least: float | None, most: float | None) -> Column:
    """Whether a / b is out of bounds; multiplied out, so that a text without words only fails bounds on counts."""
    scale = measures[b] if b else F.lit(1)
    below = measures[a] < scale * F.lit(least) if least is not None else F.lit(False)
    above = measures[a] > scale * F.lit(most) if most is not None else F.lit(False)
    return below | above


def apply_quality_rules(documents: DataFrame, text: str = "text", into: str = "quality_rules", rules: tuple = RULES) -> DataFrame:
    """documents with a struct column `into`: the measures, and `failed`, the names of the rules that the text fails.

    A text is good if `failed` is empty. Null and empty texts fail for having
    too few words. A column `into` is replaced; all others stay.
    """
    measured = unused_name(documents, "measured")
    rows = documents.withColumn(measured, text_measures(F.col(text)))
    failed = F.array_compact(F.array(*[F.when(_fails(F.col(measured), *rule[1:]), F.lit(rule[0])) for rule in rules]))
    return rows.withColumn(into, F.struct(f"{measured}.*", failed.alias("failed"))).drop(measured)
