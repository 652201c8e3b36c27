"""Personal data and secrets in texts: spans, checks and confidence.

Regular expressions propose spans, validators confirm them (number ranges,
the Luhn digit of cards, the mod-97 remainder of IBANs, the mix of characters
in secrets), and words close to a span raise its score.  Spans of clear form stay whatever their
score; those of a form that other numbers share need a context word.

Patterns use possessive repetition, so long runs of letters or digits take
linear time, and start where the run starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order that breaks ties between spans of equal start.
KINDS = ["email", "ip", "card", "phone", "iban", "local_phone", "access_key", "secret"]
CERTAIN = KINDS[:4]
LEAST_SCORE = 0.7
CONTEXT = 40

# Characters of an IBAN by country.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """A pattern that ends where the country's IBANs do; countries that are
    not listed may have any length."""
    group, known = r"(?:\x20?[A-Z0-9]{4})", "|".join(IBAN_SIZES.values()).replace(" ", "|")
    forms = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{group}{{{size // 4 - 1}}}"
             + (rf"\x20?[A-Z0-9]{{{size % 4}}}" if size % 4 else "") for size, codes in IBAN_SIZES.items()]
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}{group}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(forms)})(?![A-Za-z0-9])"


# Access keys and tokens that services issue with a fixed beginning.
ACCESS_KEYS = [
    "(?:AKIA|ASIA)[A-Z0-9]{16}", "AIza[A-Za-z0-9_-]{35}", "gh[opsru]_[A-Za-z0-9]{36}", "github_pat_[A-Za-z0-9_]{82}",
    "glpat-[A-Za-z0-9_-]{20}", "xox[abprs]-[A-Za-z0-9-]{10,72}", "[rs]k_live_[A-Za-z0-9]{24,99}",
    r"eyJ[A-Za-z0-9_-]{8,4000}\.eyJ[A-Za-z0-9_-]{8,4000}\.[A-Za-z0-9_-]{8,4000}", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
]
# A name that a secret is assigned to, as in: token = "...".
_ASSIGNED = r"(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key)[\"']?\x20{0,2}[:=]"
_QUOTE = r"\x20{0,2}[\"']?"
_SECRET = "A-Za-z0-9+/_=.~-"

_LOCAL = "A-Za-z0-9._%+-"
# Cards have 12 digits or more; shorter numbers would only be collected to be dropped.
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": _iban(),
    "local_phone": r"(?<![0-9+().-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "access_key": rf"(?<![A-Za-z0-9])(?:{'|'.join(ACCESS_KEYS)})(?![A-Za-z0-9])",
    "secret": rf"(?<=[\x20:=\"'])(?<=(?i:{_ASSIGNED}{_QUOTE}))[{_SECRET}]{{12,}}+",
}
# What a text must hold for the pattern to be worth running: one of some words, or
# a form.  Forms start with one kind of character that is rare in prose, since all
# that could come first is tried at every character of every text.
HINTS = {
    "email": ["@"], "phone": ["+"], "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?+[0-9]){11}",
    "iban": r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", "local_phone": r"[0-9]{3}[.-][0-9]{4}",
    "access_key": ["AKIA", "ASIA", "AIza", "gho_", "ghp_", "ghs_", "ghr_", "ghu_", "github_pat_", "glpat-", "xox",
                   "k_live_", "eyJ", "-----BEGIN "],
    "secret": f"[:=](?<=(?i:{_ASSIGNED})){_QUOTE}[{_SECRET}]{{12}}",
}
# Every text with a hint of these kinds holds one of the forms in NUMBER, so one
# search rules them all out in most texts.
NUMBER_KINDS = ["ip", "card", "iban", "local_phone"]
NUMBER = (r"[0-9](?:\.[0-9]++\.[0-9]|(?:[\x20-]?+[0-9]){11}|(?<=[A-Z]{2}[0-9])[0-9]\x20?[A-Z0-9]{4}"
          r"|[0-9]{2}[.-][0-9]{4})")
CONTEXT_WORDS = {
    "email": r"(?i)\b(?:e-?mail|contact|write|mailto)\b", "ip": r"(?i)\b(?:ip|address|host|server)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|cell)\b", "iban": r"(?i)\b(?:iban|bank|account)\b",
    "local_phone": r"(?i)\b(?:phone|tel|call|mobile|fax|cell)\b",
    "access_key": r"(?i)\b(?:key|token|secret|credentials?)\b", "secret": r"(?i)\b(?:login|auth|credentials?|bearer)\b",
}
# Score of a confirmed span without context; a context word adds 0.3, up to 1.
SCORES = {"email": 0.7, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "local_phone": 0.4,
          "access_key": 0.9, "secret": 0.7}


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    doubled = F.array(*[F.lit(sum(divmod(2 * d, 10))) for d in range(10)])
    size = F.length(digits)
    values = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(
        i % 2 == 1, F.get(doubled, F.substring(digits, size - i, F.lit(1)).cast("int"))).otherwise(
        F.substring(digits, size - i, F.lit(1)).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN, letters counted from A = 10, leaves remainder 1."""
    compact = F.regexp_replace(iban, " ", "")
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)),
                        lambda i: F.ascii(F.substring(turned, i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), lambda r, c: F.when(c < 58, (r * 10 + c - 48) % 97)
                       .otherwise((r * 100 + c - 55) % 97)) == 1


def _valid(kind: str, found: Column) -> Column:
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: found.rlike(rf"^(?:{byte}\.){{3}}{byte}$"),
        "card": lambda: F.length(_digits(found)).between(12, 19) & luhn(_digits(found)),
        "phone": lambda: F.length(_digits(found)).between(9, 15),
        "iban": lambda: mod97(found),
        "local_phone": lambda: F.lit(True),
        "access_key": lambda: F.lit(True),
        # Secrets are drawn at random: letters and digits, few of them repeated.
        "secret": lambda: (found.rlike("[0-9]") & found.rlike("[A-Za-z]")
                           & (F.size(F.array_distinct(F.split(found, ""))) >= 8)),
    }[kind]()


def _hinted(kind: str) -> Column:
    """Whether ``text`` holds what the kind's pattern needs."""
    text, hint = F.col("text"), HINTS[kind]
    if kind in NUMBER_KINDS:
        return text.rlike(NUMBER) & text.rlike(hint)
    if isinstance(hint, str):
        return text.rlike(hint)
    return reduce(Column.__or__, [text.contains(word) for word in hint])


def _spans(kind: str) -> Column:
    """Confirmed spans of one kind in ``text``: ``start, rank, end, kind,
    found, score``.

    The gaps between matches, from splitting at the same pattern, give the
    positions in code points.
    """
    pattern = F.lit(PATTERNS[kind])
    pieces = F.arrays_zip(F.split("text", PATTERNS[kind], -1).alias("gap"),
                          F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    kind_of = "array<struct<start:int,end:int,found:string>>"

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(kind_of).alias("spans")),
                         place, lambda state: state["spans"])
    confirmed = F.filter(placed, lambda s: s["found"].isNotNull() & _valid(kind, s["found"]))

    def rate(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.substring(F.col("text"), first + 1, span["start"] - first)
        after = F.substring(F.col("text"), span["end"] + 1, F.lit(CONTEXT))
        near = before.rlike(CONTEXT_WORDS[kind]) | after.rlike(CONTEXT_WORDS[kind])
        score = F.least(F.lit(SCORES[kind]) + F.when(near, 0.3).otherwise(0.0), F.lit(1.0))
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        span["end"].alias("end"), F.lit(kind).alias("kind"), span["found"].alias("found"),
                        score.alias("score"))

    rated = F.transform(confirmed, rate)
    if kind not in CERTAIN:
        rated = F.filter(rated, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(_hinted(kind), rated)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id, spans``, the personal data of the whole
    text by start, then kind.

    A span has ``start`` and ``end`` in code points (end exclusive), ``rank``
    (the kind's place in ``KINDS``), ``kind``, ``found`` and ``score``.  Spans
    of one kind do not overlap; those of different kinds may.  Null and empty
    texts have no spans.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.select("id", *[_spans(kind).alias(kind) for kind in KINDS])
    none = F.array().cast(found.schema[KINDS[0]].dataType)
    return found.select("id", F.sort_array(F.concat(*[F.coalesce(kind, none) for kind in KINDS])).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
