"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark's own functions. A pattern's matches and the
text between them together give the offsets of all matches, so a text is read
twice for each kind it has and once for each kind it lacks. Quantifiers are
possessive and no match starts inside a run that has already failed, which
keeps the search linear in very long texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import let

#: Characters before a match in which context words count.
CONTEXT = 40
#: Matches placed at a time, since adding to an array copies it.
BLOCK = 256
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"


#: Characters of an IBAN after its country and check digits, and the countries that have so many.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "IR IS TR", 23: "BI CF CG CM DJ DZ FR GA GQ GR IT KM MC MG MR SM TD TG",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}


def _iban_pattern() -> str:
    """An account number as long as its country has them, so that words after it stay out; of an unlisted country, as long as can be."""
    listed = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, countries in IBAN_LENGTHS.items()]
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*listed, other])})(?![A-Za-z0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")  # digit sums of the doubled digits
    places = [F.substring(doubled if at % 2 == 0 else padded, at, 1).cast("int") for at in range(1, 20)]
    return sum(places[1:], places[0]) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number without blanks passes the ISO 7064 check of IBANs."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, "(?<=.)(?=.)"), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. Kinds that are always reported have no least score."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    words: str
    least: float = 0.0


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|contacto|courriel|kontakt"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, "ip|host|server|address|adresse"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: F.length(_digits(m)).between(13, 19) & luhn(_digits(m)), 0.6, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|tel|call|mobile|fax|telefon"),
    Kind("iban", _iban_pattern(),
         lambda m: mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.8, "iban|account|konto|compte|cuenta", 0.5),
    Kind("secret", r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64})(?![A-Za-z0-9])",
         lambda m: F.lit(True), 0.3, "token|key|secret|password|passwort", 0.5),
)


def _spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind, in order of their start."""
    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        near = F.lower(F.right(piece["gap"], F.lit(CONTEXT))).rlike(rf"\b(?:{kind.words})")
        score = F.lit(kind.score) + F.when(near | piece["match"].startswith("AKIA"), 0.3).otherwise(0.0)
        found = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        wanted = kind.confirmed(piece["match"]) & (score >= kind.least)
        return F.struct(end.alias("at"), F.when(wanted, F.concat(done["spans"], F.array(found))).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(SPANS)

    def placed(matches: Column) -> Column:
        gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))

        def all_spans(pieces: Column) -> Column:
            def place_block(done: Column, first: Column) -> Column:
                block = F.aggregate(F.slice(pieces, first, F.lit(BLOCK)), F.struct(done["at"].alias("at"), none.alias("spans")), place)
                return let(block, lambda b: F.struct(b["at"].alias("at"), F.concat(done["spans"], b["spans"]).alias("spans")))

            start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
            return F.aggregate(F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK)), start, place_block, lambda done: done["spans"])

        return F.when(F.size(matches) == 0, none).otherwise(
            let(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), all_spans))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed)


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, score) by kind in the order of KINDS, then start.

    Offsets count code points, the end is exclusive. Spans of one kind never
    overlap; those of different kinds may. Null and empty texts have none.
    """
    return let(F.coalesce(text, F.lit("")), lambda t: F.concat(*[_spans_of(kind, t) for kind in KINDS]))


def spans_as_text(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """kind:start:end of the spans (of some kinds only), comma-joined."""
    chosen = spans if kinds is None else F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that overlap share the first one's."""
    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        added = F.concat(done["parts"], F.array(before, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["parts"]).otherwise(added).alias("parts"))

    in_order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        in_order, start, cut,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))))


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """documents with personal data in the text column replaced; a null text stays null, other columns stay."""
    return documents.withColumn(text, F.when(F.col(text).isNotNull(), let(
        F.struct(F.col(text).alias("text"), personal_data(F.col(text)).alias("spans")),
        lambda found: redacted(found["text"], found["spans"]))))
