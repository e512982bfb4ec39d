"""Keyed pseudonyms for personal data in texts, of the same format as what they replace.

Numbers, addresses and dates are permuted within their own format by a Feistel network: two
halves in turn add a keyed hash of the other one, modulo their sizes.  That is one to one, so equal
values stay equal across documents, different ones stay different, and a valid value stays valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
# Possessive repeats and anchored beginnings keep the search linear in long unbroken texts, and off the stack.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:AKIA|ASIA)[A-Z0-9]{16}|(?:sk|pk|ghp|gho|xoxb)[-_][A-Za-z0-9_-]{16,})(?![A-Za-z0-9])"
DATE = r"(?<!\d)(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)"
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
WORLD_PHONE = r"(?<![\w+])\+[1-9]\d{0,2}(?:[ .-]?(?:\(\d{1,4}\)|\d{2,4})){2,5}(?!\d)"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
ID_NUMBER = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){13,18}(?!\d)"
ANY = "|".join((EMAIL, SECRET, DATE, IP, PHONE, WORLD_PHONE, ID_NUMBER, IBAN, CARD))
FIRST_DAY, WEEKS, DAYS = "1900-01-01", 17, 4297  # 17 * 4297 days are exactly the years 1900 to 2099


def permuted(left: Column, right: Column, size_left: Column, size_right: Column, key: str, kind: str) -> tuple[Column, Column]:
    """One-to-one keyed change of a pair of numbers below their sizes."""
    pair = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    for k in range(ROUNDS):
        added = lambda x, other, size: F.pmod(x + F.pmod(F.xxhash64(F.lit(key), F.lit(kind), F.lit(k), size_left, size_right, other), size), size)
        # binding the pair to a lambda variable keeps each round's result from being worked out again
        pair = F.transform(F.array(pair), lambda p: F.struct(
            (added(p["l"], p["r"], size_left) if k % 2 == 0 else p["l"]).alias("l"),
            (p["r"] if k % 2 == 0 else added(p["r"], p["l"], size_right)).alias("r")))[0]
    return pair["l"], pair["r"]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, at most 36."""
    n = F.length(digits)
    half = F.floor((n + 1) / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    left, right = permuted(F.substring(digits, F.lit(1), half).cast("long"),
                           F.coalesce(F.substring(digits, half + 1, n).try_cast("long"), F.lit(0)), size(half), size(n - half), key, kind)
    return F.concat(F.lpad(left.cast("string"), half, "0"), F.when(n > 1, F.lpad(right.cast("string"), n - half, "0")).otherwise(""))


def _refilled(value: Column, digits: Column) -> Column:
    """Put digits in the places where a value has digits."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("k"))
    return F.aggregate(F.split(value, ""), start, lambda a, c: F.when(
        c.between("0", "9"), F.struct(F.concat(a["out"], F.substring(digits, a["k"], F.lit(1))).alias("out"), (a["k"] + 1).alias("k")))
        .otherwise(F.struct(F.concat(a["out"], c).alias("out"), a["k"].alias("k"))), lambda a: a["out"])


def luhn_sum(digits: Column) -> Column:
    """Checksum of a card number: every second digit from the right doubled; 0 for a valid number."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        F.floor(c.cast("int") * 2 / 10).cast("int") + c.cast("int") * 2 % 10))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10


def _card(digits: Column, key: str) -> Column:
    """Permute all but the check digit, which is set so that the number stays valid."""
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    return F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]


def iban_rest(account: Column) -> Column:
    """Remainder of an account number without spaces by 97, read with its first four characters last; 1 for a valid one."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c.between("0", "9"), rest * 10 + c.try_cast("int")).otherwise(
        rest * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: str) -> Column:
    """Permute the digits after country and check digits, and set the check digits so that the number is valid."""
    rest = F.substring(value, F.lit(5), F.length(value))
    new = F.transform(F.array(_refilled(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "iban"))), lambda r: F.concat(
        F.substring(value, 1, 2), F.lpad((98 - iban_rest(F.concat(F.substring(value, 1, 2), F.lit("00"), F.replace(r, F.lit(" "))))).cast("string"), 2, "0"), r))[0]
    return F.when(rest.rlike(r"\d"), new).otherwise(value)


def _valid(value: Column) -> Column:
    """False for what only looks like a card or account number; true for all else."""
    whole = lambda p: value.rlike(f"^(?:{p})$")
    return (F.when(whole(SECRET) | whole(WORLD_PHONE) | whole(PHONE), True)
            .when(whole(CARD), luhn_sum(F.regexp_replace(value, r"\D", "")) == 0)
            .when(whole(IBAN), iban_rest(F.replace(value, F.lit(" "))) == 1).otherwise(True))


def _date(value: Column, key: str) -> Column:
    day = F.date_diff(value.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    left, right = permuted(F.floor(day / DAYS), day % DAYS, F.lit(WEEKS).cast("long"), F.lit(DAYS).cast("long"), key, "date")
    return F.coalesce(F.date_add(F.lit(FIRST_DAY).cast("date"), (left * DAYS + right).cast("int")).cast("string"), value)


def _ip(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    size = F.lit(65536).cast("long")
    left, right = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key, "ip")
    return F.transform(F.array(F.struct(left.alias("l"), right.alias("r"))), lambda p: F.concat_ws(
        ".", F.floor(p["l"] / 256).cast("string"), (p["l"] % 256).cast("string"), F.floor(p["r"] / 256).cast("string"), (p["r"] % 256).cast("string")))[0]


def pseudonym(value: Column, key: str) -> Column:
    """Replacement for one piece of personal data."""
    whole = lambda p: value.rlike(f"^(?:{p})$")
    digits = F.regexp_replace(value, r"\D", "")
    code = F.sha2(F.concat(F.lit(key), value), 256)
    long_code = F.rpad(code, F.length(value), code)
    number = (F.when(whole(PHONE), F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10),
                                            permuted_digits(F.right(digits, F.lit(10)), key, "phone")))
              .when(whole(WORLD_PHONE), F.concat(F.substring(digits, F.lit(1), F.length(digits) - F.least(F.lit(8), F.length(digits) - 1)),
                                                 permuted_digits(F.right(digits, F.least(F.lit(8), F.length(digits) - 1)), key, "phone")))
              .when(whole(ID_NUMBER), permuted_digits(digits, key, "id")).otherwise(_card(digits, key)))
    return (F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(code, 1, 12), F.lit("@example.com")))
            .when(whole(SECRET), F.when(value == F.upper(value), F.upper(long_code)).otherwise(long_code))
            .when(whole(DATE), _date(value, key)).when(whole(IP), _ip(value, key))
            .when(whole(IBAN), _iban(value, key)).otherwise(_refilled(value, number)))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """All columns of ``docs``, with personal data in text replaced, and n_replaced.

    Found are e-mail addresses, keys and other secrets, dates, IPv4 addresses, telephone and identity numbers,
    and card (14 to 19 digits) and bank account numbers (IBAN) whose check digits are right.  The same value gets the same pseudonym everywhere under one ``key``.  E-mail
    addresses and secrets, which are not numbers, get keyed hashes in their form.  The rest of a
    text is unchanged; a null text stays null with nothing replaced.  A column n_replaced of ``docs`` is replaced.
    """
    text = F.col("row.text")
    pieces = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(pieces, F.transform("found", lambda v: F.when(_valid(v), pseudonym(v, key)).otherwise(v)), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.when(F.size("found") > 0, joined).otherwise(text)
    # most texts have no digit, no @ and no secret of letters only, and need no search for the rest
    found = F.when(F.col("text").rlike(f"[0-9@]|{SECRET}"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    return docs.select(F.struct("*").alias("row"), found.alias("found")).select(
        *[(changed if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "n_replaced"],
        F.size(F.filter("found", _valid)).cast("long").alias("n_replaced"))
