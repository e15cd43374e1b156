"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything is a built-in column function, and each text is searched in its own row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.common import whole_text


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    pattern proposes spans; texts without a match of needs, which is quicker, are not searched. A confirmed span
    scores likely, and nearby more if one of the words stands close to it.
    """

    name: str
    needs: str
    pattern: str
    likely: float
    nearby: float
    words: str


#: Spans are reported from this score on. The first four kinds reach it without any words nearby.
THRESHOLD = 0.5
#: So many characters before a span, and as many after it, are searched for words.
CONTEXT = 40
#: Matches whose spans are listed together, so that no long list is copied for each further match.
MATCHES_AT_ONCE = 256
#: Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers as long as their country has them, in groups of four; of other countries, any length."""
    listed = []
    for length, countries in IBAN_COUNTRIES.items():
        fours, rest = divmod(length - 4, 4)
        end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        listed.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{end}")
    known = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(listed)}|{other})(?![A-Za-z0-9])"


#: Patterns start where a run of their signs starts and never give signs back, so long runs are read once.
KINDS = (
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        *(0.8, 0.2, r"(?i)\b(e-?mail|contact|write to|correo|kontakt)\b"),
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        *(0.6, 0.3, r"(?i)\b(ip|address|host|server|client)\b"),
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12}",
        r"(?=[0-9](?:[\x20-]?[0-9]){12})[0-9]++(?:[\x20-][0-9]++)*+",
        *(0.7, 0.3, r"(?i)\b(card|visa|mastercard|credit|debit|karte|tarjeta|carte)\b"),
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        *(0.6, 0.3, r"(?i)\b(phone|tel|call|mobile|fax|telefon|tel[eé]fono)\b"),
    ),
    Kind(
        "iban",
        r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}",
        _iban_pattern(),
        *(0.7, 0.3, r"(?i)\b(iban|account|bank|konto|cuenta|compte)\b"),
    ),
    Kind(
        "ssn",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        *(0.3, 0.5, r"(?i)\b(ssn|social security|taxpayer|tax id)\b"),
    ),
)
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def passes_luhn(digits: Column) -> Column:
    """Luhn's check: from the right, every second digit counts double, less 9 if over 9; the sum ends in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
    doubled = F.transform(
        values, lambda value, place: F.when(place % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """The check of account numbers: the first four signs moved to the end, A to Z read as 10 to 35, leave 1 modulo 97."""
    plain = F.regexp_replace(code, " ", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    values = F.transform(F.split(moved, ""), lambda sign: F.conv(sign, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda rest, value: (rest * F.when(value > 9, 100).otherwise(10) + value) % 97)
    return rest == 1


def _confirmed(kind: Kind, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind.name == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind.name == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind.name == "phone":
        return F.length(digits).between(9, 15)
    if kind.name == "iban":
        return passes_mod_97(match)
    return F.lit(True)


def _spans_of_kind(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order.

    The matches and the stretches between them make up the text in turn, so places follow from their lengths. The
    characters ahead of each place are carried along, so that a text with many matches is still read once. Spans
    are listed by MATCHES_AT_ONCE matches, so the time grows with the matches and not with their square.
    """
    nothing = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        ahead = F.right(F.concat(state["ahead"], part["before"]), F.lit(CONTEXT))
        near = F.concat_ws("\n", ahead, part["after"])
        score = F.when(near.rlike(kind.words), kind.likely + kind.nearby).otherwise(kind.likely)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        reported = _confirmed(kind, part["match"]) & (score >= THRESHOLD)
        found = F.when(reported, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        ahead = F.right(F.concat(ahead, part["match"]), F.lit(CONTEXT))
        return F.struct(end.alias("at"), ahead.alias("ahead"), found.cast(f"array<{SPAN}>").alias("found"))

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    followed = rf"(?:{kind.pattern})(?=([\s\S]{{0,{CONTEXT}}}))"
    pieces = F.zip_with(
        matches,
        F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches)),
        lambda match, before: F.struct(match.alias("match"), before.alias("before")),
    )
    parts = F.zip_with(
        pieces,
        F.regexp_extract_all(text, F.lit(followed), F.lit(1)),
        lambda piece, after: F.struct(piece["match"].alias("match"), piece["before"].alias("before"), after.alias("after")),
    )

    def list_spans(parts: Column) -> Column:
        def add_portion(state: Column, portion: Column) -> Column:
            start = F.struct(state["at"].alias("at"), state["ahead"].alias("ahead"), nothing.alias("found"))
            of_portion = F.slice(parts, portion * MATCHES_AT_ONCE + 1, F.lit(MATCHES_AT_ONCE))
            return F.aggregate(
                of_portion,
                start,
                add,
                lambda end: F.struct(end["at"], end["ahead"], F.concat(state["lists"], F.array(end["found"])).alias("lists")),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("ahead"), F.array().cast(f"array<array<{SPAN}>>").alias("lists"))
        portions = F.sequence(F.lit(0), F.floor(F.size(parts) / MATCHES_AT_ONCE).cast("int"))
        return F.flatten(F.aggregate(portions, start, add_portion)["lists"])

    # As the only element of a list, the matches are found once and not again for each portion.
    return F.when(text.rlike(kind.needs), F.transform(F.array(parts), list_spans)[0]).otherwise(nothing)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text, by kind as KINDS lists them, then by place.

    Each has kind, start, end (code points, end exclusive) and score. Spans of one kind don't overlap; those of
    different kinds may.
    """
    return F.concat(*(_spans_of_kind(text, kind) for kind in KINDS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (see personal_spans) of each whole text, one row for each input row.

    Only doc_id and text are read; other columns may have any name. Null and empty texts have no spans. Repeated
    rows and rows without doc_id each get their own result. An empty table gives an empty result.
    """
    return docs.select("doc_id", personal_spans(whole_text(F.col("text"))).alias("spans"))
