r"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Kinds with a fixed form are always reported: ``email``, ``ip``, ``card`` (Luhn)
and ``phone``.  Two more need more evidence and are reported from
``MIN_SCORE`` on: ``iban`` (the length its country sets, and mod 97) and
``secret``, a long random-looking value after a word such as "token" or "password".

Spans of one kind never overlap; they are found from left to right.  A null text
is empty.  Repeated rows give the same spans.  Everything is a column
expression, and each pattern passes over a text once, going back over no more than
one account number, so that long runs of digits or letters cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places found are marked with this character; where a text has it, it stands for another one no pattern knows.
_MARK, _OTHER = "\u0001", "\u0002"

_LOCAL = "A-Za-z0-9._%+-"
#: Characters of an account number by country, with the countries that use such numbers without having registered them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items()
)
#: A match begins where its first run of characters begins, or right after the match before it.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+=*+",
}
#: Kinds tried at every place, as what only looks like one may reach into a real one.
_OVERLAPPING = {"iban"}
#: What a text must hold for a pattern to be worth trying.
_NEEDED = {"email": "@", "ip": ".", "phone": "+"}

#: Score of a span by its form alone, what a context word adds, and the least score reported.
FORM_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.3}
CONTEXT_GAIN = 0.2
MIN_SCORE = 0.5
#: Characters before a span in which its context words count.
CONTEXT_WIDTH = 40
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|contact|write|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|mobile|call|fax)\b",
    "iban": r"(?i)\b(?:iban|account|bank|konto)\b",
    "secret": r"(?i)(?<![a-z0-9])(?:token|secret|password|passwd|api[_ -]?key|key)\b[\"' :=]*$",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether 12 to 19 digits have a sum, every second one from the right doubled, that ends in 0."""
    digits = _digits(match)
    places = F.split(F.reverse(digits), "").cast("array<int>")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + d)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(False)


def _mod_97(match: Column) -> Column:
    """Whether an account number, its first four characters moved to the end and letters read as 10 to 35, is 1 mod 97."""
    packed = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(packed, F.lit(5)), F.substring(packed, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(
        F.split(turned, ""), F.lit(0), lambda acc, c: (acc * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97
    )
    return F.when(F.length(packed).between(15, 34), rest == 1).otherwise(False)


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"))
    if kind == "card":
        return _luhn(match)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return _mod_97(match)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """The confirmed spans of one kind: ``start``, ``stop`` (exclusive, in characters), ``rank``, ``kind``, ``score``."""
    # where matches may overlap, each is put in as a copy before its own place
    copied = kind in _OVERLAPPING
    pattern = f"(?=({PATTERNS[kind]}))" if copied else f"({PATTERNS[kind]})"
    found = F.split(F.regexp_replace(text, pattern, f"{_MARK}$1{_MARK}"), _MARK, -1)
    fields = "array<struct<start:int,stop:int,match:string,before:string>>"

    def step(acc: Column, piece: Column) -> Column:
        # texts between matches and matches take turns
        inside = acc["inside"]
        stop = acc["at"] + F.length(piece)
        span = F.struct(
            acc["at"].alias("start"), stop.alias("stop"), piece.alias("match"), acc["before"].alias("before")
        )
        passed = F.right(F.concat(acc["before"], F.right(piece, F.lit(CONTEXT_WIDTH))), F.lit(CONTEXT_WIDTH))
        return F.struct(
            (F.when(inside, acc["at"]).otherwise(stop) if copied else stop).alias("at"),
            (F.when(inside, acc["before"]).otherwise(passed) if copied else passed).alias("before"),
            (~inside).alias("inside"),
            F.when(inside, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
        )

    start = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(False).alias("inside"), F.array().cast(fields).alias("spans")
    )
    spans = F.aggregate(found, start, step, lambda acc: acc["spans"])
    scored = F.transform(
        F.filter(spans, lambda s: _confirmed(kind, s["match"])),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(list(PATTERNS).index(kind)).alias("rank"),
            s["stop"].alias("stop"),
            F.lit(kind).alias("kind"),
            (F.lit(FORM_SCORE[kind]) + F.when(s["before"].rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)).alias("score"),
        ),
    )
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,kind:string,score:double>>")
    if copied:
        free = lambda taken, s: F.coalesce(F.get(taken, F.size(taken) - 1)["stop"], F.lit(0)) <= s["start"]
        scored = F.aggregate(scored, none, lambda taken, s: F.when(free(taken, s), F.concat(taken, F.array(s))).otherwise(taken))
    worth = text.contains(_NEEDED[kind]) if kind in _NEEDED else text.rlike("[0-9]")
    return F.when(worth, F.filter(scored, lambda s: s["score"] >= MIN_SCORE)).otherwise(none)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by ``spans``, ordered by start and then by kind."""
    clean = documents.withColumn("text", F.translate(F.coalesce("text", F.lit("")), _MARK, _OTHER))
    found = clean.withColumns({f"of_{kind}": _spans(F.col("text"), kind) for kind in PATTERNS}).drop("text")
    every = F.array_sort(F.concat(*(f"of_{kind}" for kind in PATTERNS)))
    return found.withColumn("spans", every).drop(*(f"of_{kind}" for kind in PATTERNS))
