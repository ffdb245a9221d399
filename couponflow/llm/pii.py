"""Find personal data: patterns propose, checksums confirm, nearby words weigh.

Only column functions run, so the work stays in Spark's own operators: one scan, no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.llm.spans import let, regex_spans

#: Characters before a match in which context words count.
CONTEXT = 40
#: Country codes of bank account numbers (IBAN) by the number's length without spaces.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    ``hint`` is a test that every text with a match passes, cheaper than the pattern.  With ``whole``,
    ``pattern`` finds only how a match begins and ``whole`` reads all of it from there, so that a false
    beginning hides no match that starts inside it.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    score: float
    hint: Callable[[Column], Column] = lambda text: F.lit(True)
    whole: str | None = None


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _ip_valid(text: Column) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


def _card_valid(text: Column) -> Column:
    return let(_digits(text), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))


def mod97(text: Column) -> Column:
    """The remainder by 97 of an account number, its first four characters moved to the end and
    letters read as 10 to 35."""
    rearranged = let(F.regexp_replace(text, " ", ""), lambda t: F.concat(F.substr(t, F.lit(5)), F.left(t, F.lit(4))))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(rearranged, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


def _iban_pattern() -> str:
    """An account number from its first character on, as long as its country's numbers are."""
    by_length = (
        rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    return f"^(?:{'|'.join(by_length)})(?![A-Za-z0-9])"


# A match of the first two starts at a run's first character or where the last match ended; saying so
# keeps long runs without a match from being tried at each of their characters.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: F.lit(True),
        "mail|contact|write|address",
        0.9,
        lambda text: F.contains(text, F.lit("@")),
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip_valid,
        "ip|address|host|server|login",
        0.6,
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card_valid, "card|visa|credit|debit|payment", 0.8),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda t: F.length(_digits(t)).between(8, 15),
        "phone|call|mobile|tel|fax",
        0.7,
        lambda text: F.contains(text, F.lit("+")),
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})",
        lambda t: mod97(t) == 1,
        "iban|account|bank|transfer",
        0.9,
        whole=_iban_pattern(),
    ),
)
#: Characters of the longest match that ``whole`` reads, with a space before each and the character after it.
LONGEST = 2 * max(IBAN_COUNTRIES) + 1
FINDINGS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _findings(text: Column, kind: Kind) -> Column:
    def scored(span: Column) -> Column:
        before = F.greatest(span["start"] - CONTEXT, F.lit(0))
        near = F.substr(text, before + 1, span["start"] - before).rlike(f"(?i){kind.context}")
        score = F.lit(kind.score) + F.when(near, (1 - kind.score) / 2).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"], span["end"], score.alias("score"))

    def read_whole(span: Column) -> Column:
        ahead = F.substr(text, span["start"] + 1, F.lit(LONGEST))
        return let(
            F.regexp_extract(ahead, kind.whole, 0),
            lambda t: F.struct(span["start"].alias("start"), (span["start"] + F.length(t)).alias("end"), t.alias("text")),
        )

    spans = regex_spans(text, kind.pattern)
    if kind.whole:
        spans = F.filter(F.transform(spans, read_whole), lambda s: s["text"] != "")
    spans = F.filter(spans, lambda s: kind.valid(s["text"]))
    return F.when(kind.hint(text), F.transform(spans, scored)).otherwise(F.array()).cast(FINDINGS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``findings``: e-mail and IP addresses, payment cards, phone numbers
    and bank accounts, by kind in this order, then by start.

    Each finding has a score from 0 to 1, higher beside words that announce its kind.  A match that
    fails its check is dropped and nothing inside it is tried again, except for bank accounts.  A null text counts as empty and
    has no findings; repeated rows and null ids pass through; other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.concat(*[_findings(text, k) for k in KINDS]).alias("findings")
    )
