"""Format-preserving pseudonyms for personal data, in SQL functions alone.

E-mail addresses, card numbers, telephone numbers, IP addresses, social security numbers
and dates are found by pattern and validated.  A keyed Feistel network then permutes each
value within its format: letters stay letters, digits digits, check digits and dates stay
valid.  It is a permutation, so equal values get equal pseudonyms in every document,
different values different ones, and whoever holds the key can reverse it.

Telephone numbers are North American ones, with or without separators, and those of any
country after a plus sign, whose country code stays.  Dates, from 1900 to 2099, are written
2024-03-14, 14.03.2024, 03/14/2024, 14/03/2024, 14-3-2024, March 14, 2024 or 14 Mar 2024, with
English names of months.  A date that can be read both ways has its month first between
slashes, its day first otherwise.

Defined results: a null text stays null; values that fail validation (a wrong check digit,
an octet over 255, a 30th of February) stay as they are; repeated rows are treated alike;
other columns are kept; no documents give no rows.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

#: Steps in which a date is moved on until it fits its way of writing, at most.
WALK = 256

#: Days from 1900 to 2099.
DAYS = 73_049

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December")
#: The names as they are written, each with its short form; May has none of its own.
NAMES = [style(m) for style in (str, str.upper, str.lower) for m in (*MONTHS, *(m[:3] for m in MONTHS if m != "May"))]

_MONTH = f"(?:{'|'.join(NAMES)})"
_DAY = r"(?:0[1-9]|[12]\d|3[01]|[1-9])"
_YEAR = r"(?:19|20)\d\d"

#: Dates as yyyy-mm-dd; as numbers between equal signs; with the name of the month first, or the day.
ISO = r"(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?!\w|-\d)"
NUMERIC = rf"(?<![\w./-])\d\d?(?:\.\d\d?\.|/\d\d?/|-\d\d?-){_YEAR}(?!\w|[./-]\d)"
NAME_FIRST = rf"(?<!\w){_MONTH}\.? {_DAY}(?:st|nd|rd|th)?,? {_YEAR}(?!\w)"
DAY_FIRST = rf"(?<!\w){_DAY}(?:st|nd|rd|th)?\.?(?: of)?[ -]{_MONTH}\.?,?[ -]{_YEAR}(?!\w)"

#: North American telephone numbers with separators and without, and those of any country.
SPACED = r"(?<![\w+(.-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|-\d)"
PLAIN = r"(?<![\w+.-])1?[2-9]\d\d[2-9]\d{6}(?!\w|[.-]\d)"
ABROAD = r"(?<![\w+])\+[1-9](?:[ ()./-]{0,2}\d){7,14}(?!\w|-\d)"

#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "date": rf"(?:{ISO}|{NUMERIC}|{NAME_FIRST}|{DAY_FIRST})",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?!\w|-\d)",
    "phone": rf"(?:{SPACED}|{PLAIN}|{ABROAD})",
    "card": r"(?<![\w.-])(?:(?<!\+)|(?=\d(?:[ -]?\d){15}))\d(?:[ -]?\d){12,18}(?!\w|[.-]\d)",
}
KINDS = tuple(PATTERNS)
ANY = "|".join(PATTERNS.values())


def _chars(text: Column) -> Column:
    """The characters of a text; none for an empty one."""
    return F.filter(F.split(text, ""), lambda c: c != "")


def _shifted(text: Column, seed: Column, sign: int) -> Column:
    """Move each ASCII letter and digit within its class by a keyed amount."""
    def move(c: Column, i: Column) -> Column:
        by, code = F.xxhash64(seed, i), F.ascii(c)
        turn = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + sign * F.pmod(by, F.lit(size)), F.lit(size)))
        return (F.when(c.between("0", "9"), turn(48, 10)).when(c.between("a", "z"), turn(97, 26))
                .when(c.between("A", "Z"), turn(65, 26)).otherwise(c))

    return F.array_join(F.transform(_chars(text), move), "")


def permuted_text(text: Column, key: str, reverse: bool = False) -> Column:
    """A keyed permutation of texts that keeps length and the class of every character."""
    half = (F.length(text) / 2).cast("int")
    state = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))
    if reverse:
        step = lambda s, r: F.struct(_shifted(s["r"], F.concat(F.lit(key), r.cast("string"), F.lit(":"), s["l"]), -1).alias("l"), s["l"].alias("r"))
        rounds = F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1))
    else:
        step = lambda s, r: F.struct(s["r"].alias("l"), _shifted(s["l"], F.concat(F.lit(key), r.cast("string"), F.lit(":"), s["r"]), 1).alias("r"))
        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, state, step, lambda s: F.concat(s["l"], s["r"]))


def permuted_number(value: Column, left: int, right: int, key: str, reverse: bool = False) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``."""
    start = F.struct(F.floor(value / right).cast("long").alias("l"), F.pmod(value, F.lit(right)).cast("long").alias("r"))
    by = lambda r, x, size: F.pmod(F.xxhash64(F.lit(key), r, x), F.lit(size))

    def forward(s: Column, r: Column) -> Column:
        l = F.pmod(s["l"] + by(r, s["r"], left), F.lit(left)).cast("long")
        return F.struct(l.alias("l"), s["r"].alias("r"))

    def forward_right(s: Column, r: Column) -> Column:
        return F.struct(s["l"].alias("l"), F.pmod(s["r"] + by(-r, s["l"], right), F.lit(right)).cast("long").alias("r"))

    def backward(s: Column, r: Column) -> Column:
        return F.struct(F.pmod(s["l"] - by(r, s["r"], left), F.lit(left)).cast("long").alias("l"), s["r"].alias("r"))

    def backward_right(s: Column, r: Column) -> Column:
        return F.struct(s["l"].alias("l"), F.pmod(s["r"] - by(-r, s["l"], right), F.lit(right)).cast("long").alias("r"))

    # Even steps change the left part by the right one, odd steps the right by the left.
    pick = lambda even, odd: lambda s, r: F.when(r % 2 == 0, even(s, r)).otherwise(odd(s, r))
    rounds = F.sequence(F.lit(1), F.lit(ROUNDS)) if not reverse else F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1))
    step = pick(backward, backward_right) if reverse else pick(forward, forward_right)
    return F.aggregate(rounds, start, step, lambda s: s["l"] * right + s["r"])


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn's sum; ``doubled`` is 1 if the last digit is a check digit, 0 if it is still to be found."""
    twice = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    each = F.transform(F.reverse(_chars(digits)), lambda c, i: F.when(i % 2 == doubled, F.get(twice, c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(each, F.lit(0), lambda s, x: s + x) % 10


def _refilled(value: Column, digits: Column) -> Column:
    """Put digits in the places of the digits of ``value``."""
    before = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(_chars(value), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def _moved_day(day: Column, key: str, reverse: bool) -> Column:
    """A keyed permutation of the days since 1900-01-01, to the end of 2099 and two days more."""
    return permuted_number(day, 319, 229, key, reverse)  # 319 * 229 is DAYS + 2


def _date(day: Column) -> Column:
    return F.date_add(F.lit("1900-01-01").cast("date"), day.cast("int"))


def _walked_day(day: Column, fits: Callable[[Column], Column], key: str, reverse: bool, steps: int = WALK) -> Column:
    """A permutation of those days to the end of 2099 whose dates fit a way of writing: days are moved on until one fits.

    At least one date in five fits, so that the steps suffice.
    """
    start = F.struct(day.cast("long").alias("day"), F.lit(False).alias("done"))

    def step(s: Column, _: Column) -> Column:
        moved = F.transform(F.array(_moved_day(s["day"], key, reverse)), lambda d: F.struct(d.cast("long").alias("day"), (fits(_date(d)) & (d < DAYS)).alias("done")))
        return F.when(s["done"], s).otherwise(F.get(moved, F.lit(0)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda s: s["day"])


def _written(number: Column, like: Column) -> Column:
    """A number with a leading zero if ``like`` has two digits."""
    return F.lpad(number.cast("string"), F.greatest(F.length(like), F.length(number.cast("string"))), "0")


def _numeric_date(value: Column, key: str, reverse: bool) -> Column:
    """The pseudonym of a date like 14.03.2024 or 3/14/2024; null if there is no such day."""
    part = lambda i: F.regexp_extract(value, r"^(\d+)(\D)(\d+)\D(\d+)$", i)
    first, sign, second, year = (part(i) for i in (1, 2, 3, 4))
    read = lambda month, day: F.datediff(F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    slashed = sign == "/"
    usual = F.when(slashed, read(first, second)).otherwise(read(second, first))
    other = F.when(slashed, read(second, first)).otherwise(read(first, second))
    month_first = slashed == usual.isNotNull()
    day_text, month_text = F.when(month_first, second).otherwise(first), F.when(month_first, first).otherwise(second)
    # A date in the less usual order has to stay one that cannot be read in the usual order.
    fits = lambda d: (((F.length(day_text) == 2) | (F.dayofmonth(d) < 10)) & ((F.length(month_text) == 2) | (F.month(d) < 10))
                      & (usual.isNotNull() | (F.dayofmonth(d) > 12)))
    new = F.transform(F.array(_walked_day(F.coalesce(usual, other), fits, key, reverse)), _date)[0]

    def text(d: Column) -> Column:
        day, month = _written(F.dayofmonth(d), day_text), _written(F.month(d), month_text)
        return F.concat(F.when(month_first, month).otherwise(day), sign, F.when(month_first, day).otherwise(month), sign, F.year(d).cast("string"))

    return F.when(F.coalesce(usual, other).isNotNull(), F.transform(F.array(new), text)[0])


def _named_date(value: Column, key: str, reverse: bool) -> Column:
    """The pseudonym of a date with the name of its month; null if there is no such day."""
    names, per_style = F.array(*map(F.lit, NAMES)), len(NAMES) // 3
    at = F.array_position(names, F.regexp_extract(value, "[A-Za-z]{3,}", 0)) - 1
    style, k = F.floor(at / per_style), at % per_style
    short = k >= 12
    month = F.when(~short, k + 1).when(k < 16, k - 11).otherwise(k - 10)
    one_or_two = r"(?<!\d)(\d\d?)(st|nd|rd|th)?(?!\d)"
    day, ending = (F.regexp_extract(value, one_or_two, i) for i in (1, 2))
    date = F.try_to_date(F.concat_ws("-", F.regexp_extract(value, r"\d{4}", 0), F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd")
    ordinal = lambda d: (F.when(d.isin(1, 21, 31), "st").when(d.isin(2, 22), "nd").when(d.isin(3, 23), "rd").otherwise("th"))
    fits = lambda d: (~short | (F.month(d) != 5)) & (~day.startswith("0") | (F.dayofmonth(d) < 10))

    def text(d: Column) -> Column:
        number = F.concat(F.when(day.startswith("0"), "0").otherwise(""), F.dayofmonth(d).cast("string"),
                          F.when(ending == "", "").otherwise(ordinal(F.dayofmonth(d))))
        name = F.get(names, (style * per_style + F.when(~short, F.month(d) - 1).when(F.month(d) < 5, F.month(d) + 11).otherwise(F.month(d) + 10)).cast("int"))
        out = F.regexp_replace(value, F.lit(one_or_two), number)
        return F.regexp_replace(F.regexp_replace(out, F.lit(r"\d{4}"), F.year(d).cast("string")), F.lit("[A-Za-z]{3,}"), name)

    days = F.datediff(date, F.lit("1900-01-01").cast("date"))
    new = F.transform(F.array(_walked_day(days, fits, key, reverse)), lambda x: text(_date(x)))[0]
    return F.when(date.isNotNull() & ((ending == "") | (ending == ordinal(F.dayofmonth(date)))), new)


def _plain_phone(digits: Column, key: str, reverse: bool) -> Column:
    """The pseudonym of a North American number: neither its area code nor the rest starts with 0 or 1."""
    area, rest = F.substring(digits, -10, 3).cast("long") - 200, F.substring(digits, -7, 7).cast("long") - 2_000_000
    moved = permuted_number(area * 8_000_000 + rest, 800, 8_000_000, key, reverse)
    whole = F.transform(F.array(moved), lambda m: (F.floor(m / 8_000_000) + 200) * 10_000_000 + m % 8_000_000 + 2_000_000)[0]
    return F.concat(F.when(F.length(digits) == 11, "1").otherwise(""), whole.cast("string"))


def pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of one matched value, or the value itself if it isn't valid."""
    digits = F.regexp_replace(value, r"\D", "")
    tail = lambda first: F.concat(F.substring(digits, F.lit(1), first), permuted_text(F.substring(digits, first + 1, F.length(digits)), key, reverse))
    email = F.concat(permuted_text(F.substring_index(value, "@", 1), key, reverse), F.lit("@"), F.substring_index(value, "@", -1))
    octets = F.transform(F.split(value, r"\."), lambda x: x.try_cast("int"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    moved = permuted_number(address, 1 << 16, 1 << 16, key, reverse)
    ip = F.concat_ws(".", *[F.pmod(F.shiftright(moved, s), F.lit(256)) for s in (24, 16, 8, 0)])
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    # Two days at most don't fit, so the third step does.
    date = F.date_format(_date(_walked_day(day, lambda d: F.lit(True), key, reverse, steps=3)), "yyyy-MM-dd")
    payload = F.concat(F.substring(digits, F.lit(1), F.lit(1)), permuted_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key, reverse))
    card = F.transform(F.array(payload), lambda p: F.concat(p, F.pmod(10 - _check_sum(p, 0), F.lit(10)).cast("string")))[0]
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    full = lambda kind: whole(PATTERNS[kind])
    return (F.when(value.contains("@"), email)
            .when(full("ip"), F.when(F.forall(octets, lambda x: x < 256), ip).otherwise(value))
            .when(whole(ISO), F.coalesce(date, value))
            .when(whole(NUMERIC), F.coalesce(_numeric_date(value, key, reverse), value))
            .when(full("date"), F.coalesce(_named_date(value, key, reverse), value))
            .when(full("ssn"), _refilled(value, tail(F.lit(0))))
            .when(whole(SPACED), _refilled(value, tail(F.length(digits) - 9)))
            .when(whole(PLAIN), _plain_phone(digits, key, reverse))
            .when(whole(ABROAD), _refilled(value, tail(F.length(F.regexp_extract(digits, COUNTRY, 0)))))
            .otherwise(F.when(_check_sum(digits, 1) == 0, _refilled(value, card)).otherwise(value)))


def with_pseudonyms(documents: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Replace the personal data in column ``text``."""
    found = F.regexp_extract_all("text", F.lit(f"({ANY})"), F.lit(1))
    new = F.concat(F.transform(found, lambda v: pseudonym(v, key, reverse)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split("text", ANY, -1), new, lambda a, b: F.concat(a, b)), "")
    return documents.withColumn("text", F.when(F.col("text").rlike(r"@|\d[ .-]?\d"), joined).otherwise(F.col("text")))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data under pseudonyms, and how many values of each kind it held.

    The key is read from the environment variable PSEUDONYM_KEY; without one the run makes
    its own and forgets it, so that nobody can reverse the result.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held = F.col("text").rlike(r"@|\d[ .-]?\d")
    counts = [F.when(held, F.regexp_count("text", F.lit(p))).otherwise(0).cast("long").alias(f"n_{k}") for k, p in PATTERNS.items()]
    return with_pseudonyms(documents.select("doc_id", "text", *counts), os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16))
