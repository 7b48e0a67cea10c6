"""Personal data in texts, found by column expressions alone.

Patterns propose spans, checksums and ranges confirm them, and words shortly before a span raise its score. Offsets
count code points from 0 and ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
LEAST_SCORE = 0.5
SUM_BLOCK = 256


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_card(match: Column) -> Column:
    return F.length(digits(match)).between(13, 19) & F.call_function("luhn_check", digits(match))


def is_iban(match: Column) -> Column:
    """Whether the number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


# Characters of an international bank account number by country, as registered under ISO 13616.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())


@dataclass(frozen=True)
class Kind:
    """pattern: runs that it starts with are entered at their beginning only, so that long ones take linear time.
    hint: without it a text has no match. score and near: that of a confirmed match, and the gain from context."""

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    context: str
    score: float
    near: float


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True), r"mail|contact|write|@", 0.8, 0.2),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), r"\bip\b|host|server|address", 0.6, 0.3),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", is_card, r"card|visa|credit|pay", 0.6, 0.4),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda m: F.length(digits(m)).between(9, 15), r"phone|\btel|call|mobile|fax", 0.6, 0.3),
)
MORE_KINDS = (
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})\b", "", is_iban, r"iban|account|bank", 0.7, 0.3),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "-", lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), r"ssn|social|security", 0.3, 0.5),
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value computed once."""
    return F.transform(F.array(value), body)[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def running_totals(values: Column) -> Column:
    """The sum of the values before each one; sums over blocks keep this fast for long arrays."""

    def from_blocks(blocks: Column) -> Column:
        return bind(
            F.transform(blocks, total),
            lambda totals: F.flatten(F.transform(
                blocks, lambda block, b: bind(total(F.slice(totals, 1, b)), lambda before: F.transform(block, lambda _, i: before + total(F.slice(block, 1, i))))
            )),
        )

    last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / SUM_BLOCK).cast("int")
    return bind(F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * SUM_BLOCK + 1, SUM_BLOCK)), from_blocks)


def spans_of(text: Column, kind: Kind) -> Column:
    """All confirmed matches of one kind, in order: leftmost, non-overlapping; a match that fails is not tried again."""

    def located(found: Column) -> Column:
        steps = F.transform(F.arrays_zip(found["gaps"], found["matches"]), lambda x: (F.length(x["gaps"]) + F.coalesce(F.length(x["matches"]), F.lit(0))).cast("long"))
        return F.transform(
            F.slice(F.arrays_zip(found["gaps"].alias("gap"), found["matches"].alias("match"), running_totals(steps).alias("before")), 1, F.size(found["matches"])),
            lambda x: F.struct(
                F.lit(kind.name).alias("kind"),
                (x["before"] + F.length(x["gap"])).alias("start"),
                (x["before"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                x["match"].alias("text"),
                (F.lit(kind.score) + F.when(F.lower(F.right(x["gap"], F.lit(CONTEXT_CHARACTERS))).rlike(kind.context), kind.near).otherwise(0.0)).alias("score"),
            ),
        )

    found = F.struct(F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"))
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,text:string,score:double>>)")
    spans = bind(found, lambda f: F.when(F.size(f["matches"]) > 0, located(f)).otherwise(none))
    spans = F.filter(spans, lambda s: kind.confirm(s["text"]))
    return F.when(text.contains(kind.hint), spans).otherwise(none) if kind.hint else spans


def find(docs: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """Add an array of spans (kind, start, end, text, score) by kind, then start; a null text has none.

    Spans of the base kinds are kept whatever their score, others from LEAST_SCORE on. Other columns pass unchanged.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    more = [F.filter(spans_of(whole, k), lambda s: s["score"] >= LEAST_SCORE) for k in MORE_KINDS]
    return docs.withColumn(into, F.concat(*(spans_of(whole, k) for k in BASE_KINDS), *more))


def listed(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
