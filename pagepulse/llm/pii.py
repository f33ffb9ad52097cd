"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a Spark column expression. Positions count code points from
0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm.corpus import read_corpus

# Kinds in the order that breaks ties between spans with equal starts.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

# The possessive quantifiers and the looks behind only keep matching linear on long runs of letters or digits.
_LOCAL = r"[A-Za-z0-9._%+-]"
# Characters of an IBAN by country code, so that a match in groups of four does not take the words after it along.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs of the known countries in their length, and others in any, in one piece or in groups of four."""
    forms = []
    for length, codes in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:[A-Z0-9]{{{length - 4}}}|(?:\x20[A-Z0-9]{{4}}){{{groups}}}{last})")
    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?:\x20[A-Z0-9]{{4}}){{2,7}}(?:\x20[A-Z0-9]{{1,3}})?)")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _iban_pattern(),
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
# Words that make a span likelier or less likely to be what its kind says, sought within NEARBY characters of it.
SUPPORT = {
    "email": "mail|contact|write to",
    "ip": "address|host|server|client",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|mobile|tel",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national id|tax id",
}
DOUBT = "example|sample|version|dummy|isbn|order no"
NEARBY = 40
# Scores: what a pattern alone, a passed checksum, a supporting and a doubting word are worth.
PATTERN_SCORE, CHECKSUM_SCORE, SUPPORT_SCORE, DOUBT_SCORE = 0.4, 0.4, 0.2, -0.2


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, place: Column) -> Column:
        digit = F.ascii(F.substr(digits, -place, F.lit(1))) - 48
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN (capitals and digits, spaces allowed) leaves 1 when divided by 97."""
    packed = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(packed, F.lit(5)), F.substr(packed, F.lit(1), F.lit(4)))

    def add(rest: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        value = F.when(code >= 65, code - 55).otherwise(code - 48)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), add) == 1


def _confirmed(kind: str, found: Column) -> Column:
    digits = _digits(found)
    if kind == "ip":  # each part at most 255, leading zeros allowed
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return mod97(found) if kind == "iban" else F.lit(True)


def _proposed(text: Column, kind: str) -> Column:
    """Confirmed matches of one kind as structs (start, kind_order, kind, end, found), in order.

    The pieces between the matches give their positions.
    """
    pattern = PATTERNS[kind]
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    none = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int,found:string>>")

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), F.lit(kind).alias("kind"),
            end.alias("end"), pair["found"].alias("found"),
        )
        kept = F.when(_confirmed(kind, pair["found"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    matched = F.filter(pairs, lambda pair: pair["found"].isNotNull())  # the last piece has no match after it
    walked = F.aggregate(matched, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _scored(text: Column, span: Column) -> Column:
    """The span with its score instead of its text."""
    start = F.greatest(span["start"] - NEARBY, F.lit(0))
    near = F.lower(F.substr(text, start + 1, span["end"] + NEARBY - start))
    checked = span["kind"].isin("card", "iban")
    support = F.lit(False)
    for kind, words in SUPPORT.items():
        support = support | ((span["kind"] == kind) & near.rlike(words))
    score = (
        F.lit(PATTERN_SCORE)
        + F.when(checked, CHECKSUM_SCORE).otherwise(0.0)
        + F.when(support, SUPPORT_SCORE).otherwise(0.0)
        + F.when(near.rlike(DOUBT), DOUBT_SCORE).otherwise(0.0)
    )
    return F.struct(
        span["start"].alias("start"), span["kind_order"].alias("kind_order"), span["kind"].alias("kind"),
        span["end"].alias("end"), F.round(score, 2).alias("score"),
    )


def find_personal_data(docs: DataFrame, least_score: float = 0.6) -> DataFrame:
    """Add ``spans``: array of (start, kind_order, kind, end, score), ordered by start, then kind.

    Emails, IP addresses, payment cards and phone numbers are reported
    whenever their pattern and its checks hold; their score tells how sure
    that is. IBANs and national ids are reported from ``least_score`` on, so
    a national id needs a supporting word nearby. Spans of different kinds
    may overlap. NULL and empty texts have none. Other columns stay; one
    already named ``spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.withColumns({f"_{kind}": _proposed(text, kind) for kind in KINDS})
    every = F.concat(*(F.col(f"_{kind}") for kind in KINDS))
    scored = F.filter(
        F.transform(every, lambda span: _scored(text, span)),
        lambda span: (span["kind_order"] < len(BASE_KINDS)) | (span["score"] >= least_score),
    )
    return found.withColumn("spans", F.array_sort(scored)).drop(*(f"_{kind}" for kind in KINDS))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of spans of the four base kinds, a digest of these spans, and all spans as text."""
    found = find_personal_data(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda span: span["kind_order"] < len(BASE_KINDS))
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans")
    )
