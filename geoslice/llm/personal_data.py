"""Personal data in whole texts: patterns propose spans, checksums and context words decide.

Everything is a Spark SQL expression.  Patterns use possessive repeats and look
behind themselves, so that very long runs of digits or letters take linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import with_value

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "national", "local")
# A proposed span of the further kinds counts from this score on.
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# 0 to 255 after any zeros; zeros alone are a number too.
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|(?<=0))"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
NATIONAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
LOCAL = r"(?<![0-9+.-])\(?0?[0-9]{3}\)?[ ./-][0-9]{3}[ .-]?[0-9]{4}(?![0-9])"

_SPAN = "array<struct<start:int,stop:int,found:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their places: the texts between matches give the offsets."""
    empty = F.array().cast(_SPAN)

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
        start = F.struct(F.lit(0).alias("at"), empty.alias("out"))

        def add(state: Column, s: Column) -> Column:
            at = state["at"] + s["gap"]
            stop = at + F.length(s["m"])
            return F.struct(stop.alias("at"), F.concat(state["out"], F.array(
                F.struct(at.alias("start"), stop.alias("stop"), s["m"].alias("found")))).alias("out"))
        return F.aggregate(steps, start, add, lambda s: s["out"])
    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda found: F.when(F.size(found) == 0, empty).otherwise(placed(found)))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _iban_valid(found: Column) -> Column:
    """Remainder 1 modulo 97 with the first four characters moved to the end and letters as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = F.aggregate(F.array_remove(F.split(turned, ""), ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (value == 1)


def _near(text: Column, span: Column, words: str) -> Column:
    """1 if one of ``words`` stands shortly before the span, else 0."""
    start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    return F.substring(text, start + 1, span["start"] - start).rlike(f"(?i)(?<![a-z])(?:{words})").cast("int")


def _free(span: Column, taken: Column) -> Column:
    return ~F.exists(taken, lambda t: (t["start"] < span["stop"]) & (span["start"] < t["stop"]))


def find_personal_data(docs: DataFrame, keep: list[str], text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Columns ``keep`` and ``spans``: an array of ``kind, start, stop``, by kind, then start.

    Emails, IP addresses, payment cards (Luhn) and international phone numbers
    count whenever they are valid.  Bank accounts (mod 97), national numbers and
    local phone numbers are scored: validity and context words before the span
    add to a base score.  Offsets count code points.  Null and empty texts have
    no spans; spans of one kind never overlap; repeated rows are treated alike.
    """
    text = F.col("_text")
    rows = with_value(docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_raw")), "_text", F.col("_raw")).drop("_raw")
    base = {
        "email": F.when(text.contains("@"), _matches(text, EMAIL)),
        "ip": F.filter(_matches(text, IP), lambda s: s["found"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": F.filter(_matches(text, CARD), lambda s: _once(
            _digits(s["found"]), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))),
        "phone": F.when(text.contains("+"), F.filter(
            _matches(text, PHONE), lambda s: F.length(_digits(s["found"])).between(9, 15))),
    }
    none = F.array().cast(_SPAN)
    rows = with_value(rows, "_base", F.struct(*(F.coalesce(v, none).alias(k) for k, v in base.items())))
    taken = F.concat(*(F.col(f"_base.{k}") for k in BASE_KINDS))
    more = {
        "iban": F.filter(_matches(text, IBAN), lambda s: 0.6 * _iban_valid(s["found"]).cast("int")
                         + 0.3 * _near(text, s, "iban|account|konto|compte|cuenta") >= min_score),
        "national": F.filter(_matches(text, NATIONAL), lambda s: (0.3 + 0.4 * _near(text, s, "ssn|social|security|national|tax") >= min_score)
                             & _free(s, taken)),
        "local": F.filter(_matches(text, LOCAL), lambda s: (0.3 + 0.4 * _near(text, s, "phone|tel|call|mobile|cell|fax|whatsapp") >= min_score)
                          & _free(s, taken)),
    }

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    # The further kinds all need two digits side by side.
    empty = F.array().cast("array<struct<kind:string,start:int,stop:int>>")
    extra = F.when(text.rlike("[0-9]{2}"), F.concat(*(named(k, v) for k, v in more.items()))).otherwise(empty)
    return rows.select(*keep, F.concat(*(named(k, F.col(f"_base.{k}")) for k in BASE_KINDS), extra).alias("spans"))
