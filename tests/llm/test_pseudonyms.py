"""Pseudonyms keep formats, validity and equality, and leave other text alone.

All addresses, numbers and keys here are made up for the test.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from tidemark.llm.pseudonyms import permuted_digits, pseudonymised


def luhn_valid(number: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


FORMATS = {
    "ann.lee@mail7.example.com": r"user-[0-9a-f]{12}@example\.com", "+1 (974) 555-3436": r"\+1 \(\d{3}\) \d{3}-\d{4}", "97.51.17.173": r"(\d{1,3}\.){3}\d{1,3}",
    "2024-02-29": r"\d{4}-\d\d-\d\d", "4111-1111-1111-1111": r"(\d{4}-){3}\d{4}", "9807915762804495": r"\d{16}", "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "cb1a9fee807a05366fcb8b6c95c7c565ede51a72": r"[0-9a-f]{40}", "9233A8ECF7C5B09FE5949719B6B82BC439E9329B": r"[0-9A-F]{40}",
}


def test_formats_and_links(spark):
    values = list(FORMATS)
    rows = [(i, f"Before {v}, then \"{v}\"!! {values[0]}.", "clash") for i, v in enumerate(values)]
    rows += [(100, None, ""), (101, "", ""), (102, "Version 4.0. costs 12 or 3.5, see 1234", ""), (103, "word " * 50_000 + values[1], "")]
    got = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string, found string"), "key").collect()}
    mails = set()
    for i, (value, form) in enumerate(FORMATS.items()):
        m = re.fullmatch(rf'Before ({form}), then "({form})"!! (\S+)\.', got[i].text)
        assert m and value not in got[i].text and got[i].n_replaced == 3 and got[i].found == "clash", (value, got[i])
        inner = re.findall(form, got[i].text)[0]
        assert got[i].text.count(m[1]) >= 2 and (not re.fullmatch(r"[\d-]{16,}", value) or luhn_valid(value) == luhn_valid(m[1])), inner
        mails.add(m[m.lastindex])
    assert len(mails) == 1
    assert got[100].text is None and got[101].text == "" and got[102].text == rows[-2][1] and got[102].n_replaced == 0
    assert got[103].text.startswith("word word") and got[103].n_replaced == 1


def test_secrets_of_letters_only(spark):
    secrets = ["AKIA" + "QWERTZUIOPASDFGH", "ASIA" + "QWERTZUIOPASDFGH", "sk-" + "abcdefgh" * 3, "pk_" + "abcdefgh" * 3, "ghp_" + "Abcdefgh" * 3,
               "gho_" + "Abcdefgh" * 3, "xoxb-" + "abcdefgh" * 3, "abcdefab" * 4, "ABCDEFAB" * 4]
    rows = [(2 * i + k, f"{s} {end}") for i, s in enumerate(secrets) for k, end in enumerate(("alone", "in 7 words"))]
    got = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, secret in enumerate(secrets):
        alone, other = got[2 * i], got[2 * i + 1]
        assert alone.n_replaced == 1 and secret not in alone.text and alone.text.split()[0] == other.text.split()[0], secret


def iban_valid(account: str) -> bool:
    bare = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


def test_numbers_are_validated(spark):
    kept = ["9807915762804490", "978-3-16-148410-0", "9783161484100", "1700000000000", "4111 1111 1111 1112", "DE89 3704 0044 0532 0130 01", "AB12 WORD WORD WORD"]
    changed = {"+44 20 7946 0958": r"\+44 ?\d\d \d{4} \d{4}", "+49 (30) 901820": r"\+\d\d \(\d\d\) \d{6}", "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
               "GB82WEST12345698765432": r"GB\d\dWEST\d{14}", "5500 0055 5555 5559": r"(\d{4} ){3}\d{4}"}
    rows = [(i, f"({v}), {v}") for i, v in enumerate([*kept, *changed])]
    got = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert all(got[i].text == rows[i][1] and got[i].n_replaced == 0 for i in range(len(kept)))
    for (value, form), (i, _) in zip(changed.items(), rows[len(kept):]):
        new, again = re.fullmatch(r"\((.*)\), (.*)", got[i].text).groups()
        assert new == again != value and re.fullmatch(form, new) and got[i].n_replaced == 2, (value, new)
        assert not value[0].isalpha() or iban_valid(new)
        assert value[0] != "5" or luhn_valid(new)


def test_long_unbroken_texts(spark):
    address = "x@a" + ".b" * 100_000
    blob = "aB3x" * 2_500_000
    rows = [(1, f"to {address} now"), (2, blob), (3, "a." * 500_000 + "9"), (4, "1-" * 500_000), (5, "@a" * 500_000), (None, None)]
    start = time.monotonic()
    got = {r.doc_id: r for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert time.monotonic() - start < 60
    assert re.fullmatch(r"to user-[0-9a-f]{12}@example\.com now", got[1].text) and got[2].text == blob
    assert got[3].text == rows[2][1] and got[5].n_replaced == 0 and got[None].text is None


def test_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    assert {r[0] for r in numbers.select(permuted_digits(F.col("d"), "key", "t")).collect()} == {f"{i:03}" for i in range(1000)}
    days = spark.sql("select id, cast(date_add(date'1900-01-01', cast(id * 73 as int)) as string) text from range(1000)")
    changed = {r.text for r in pseudonymised(days, "key").collect()}
    assert len(changed) == 1000 and all("1900" <= d[:4] <= "2099" for d in changed)


def test_empty_table(spark):
    assert pseudonymised(spark.createDataFrame([], "doc_id long, text string"), "key").collect() == []
