"""All personal data here is made up for the tests."""

import datetime
import re

from pyspark.sql import functions as F

from forgelake.llm import pseudonyms as p
from tests.llm.samples import ODD_TEXTS

VALID = {
    "email": ["ann.lee+7@mail.example.com", "x@b.example.org", "ANN_9@mail.example.com"],
    "ip": ["84.76.107.70", "0.0.0.0", "255.255.255.255"],
    "date": ["2024-02-29", "1900-01-01", "2099-12-31"],
    "ssn": ["123-45-6789"],
    "phone": ["+1 (736) 555-2678", "736-555-2678", "1.736.555.2678"],
    "card": ["4111 1111 1111 1111", "4012888888881881", "378282246310005"],
}
INVALID = ["84.76.107.256", "2023-02-29", "4111111111111112", "1.2.3", "12345", "a@b"]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_come_back(spark):
    values = [(k, v) for k, vs in VALID.items() for v in vs]
    texts = [v for _, v in values] + [f"see {v}, and {v}." for _, v in values] + INVALID + ODD_TEXTS
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Found string").repartition(2)
    new = p.with_pseudonyms(docs, "key")
    got = {r.doc_id: r.text for r in new.collect()}
    for i, (kind, v) in enumerate(values):
        assert got[i] != v and re.fullmatch(p.PATTERNS[kind], got[i]), (v, got[i])
        assert [c if not c.isalnum() else c.isdigit() for c in got[i].partition("@")[0]] == [
            c if not c.isalnum() else c.isdigit() for c in v.partition("@")[0]] or kind == "ip"
        assert got[len(values) + i] == f"see {got[i]}, and {got[i]}."
        assert kind != "card" or luhn(got[i])
        assert kind != "date" or datetime.date.fromisoformat(got[i])
    for i in range(2 * len(values), len(texts)):
        assert got[i] == texts[i]
    assert new.columns == docs.columns
    back = {r.doc_id: r.text for r in p.with_pseudonyms(new, "key", reverse=True).collect()}
    assert back == dict(enumerate(texts))
    other = {r.doc_id: r.text for r in p.with_pseudonyms(docs, "other key").collect()}
    assert all(other[i] != got[i] for i in range(len(values)))


def test_other_phone_numbers_and_dates_keep_their_format_and_come_back(spark):
    phones = ["+14155552671", "4155552671", "14155552671", "+44 20 7946 0958", "+49 (0)30 901820", "+353-1-496-0123"]
    dates = ["14.03.1987", "03/14/1987", "14/03/1987", "03/04/1987", "3/4/1987", "31.1.2001", "14-03-1987", "29.02.2024"]
    dates += ["March 14, 1987", "14 March 1987", "Mar 4, 1987", "MAY 3rd, 1987", "1st of june 2001", "Dec. 04, 1999", "14-Mar-1987"]
    wrong = ["30.02.1987", "13/13/1987", "February 30, 1987", "March 14nd, 1987", "1155552671", "4150552671", "+1234567", "14.03.1787"]
    texts = [t for v in phones + dates for t in (v, f"on {v}, or ({v}).")] + wrong
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = p.with_pseudonyms(docs, "key")
    got = {r.doc_id: r.text for r in new.collect()}
    for i, v in enumerate(phones + dates):
        now = got[2 * i]
        assert now != v and re.fullmatch(p.PATTERNS["phone" if v in phones else "date"], now), (v, now)
        assert got[2 * i + 1] == f"on {now}, or ({now})."
        if v[-1].isdigit() and not re.search("[A-Za-z]", v):
            assert re.sub(r"\d", "0", now) == re.sub(r"\d", "0", v)
    assert [got[2 * i][:k] for i, k in ((0, 2), (3, 3), (5, 4))] == ["+1", "+44", "+353"]
    assert [got[2 * (len(phones + dates)) + i] for i in range(len(wrong))] == wrong
    assert {r.doc_id: r.text for r in p.with_pseudonyms(new, "key", reverse=True).collect()} == dict(enumerate(texts))


def test_dates_of_one_format_get_different_pseudonyms(spark):
    days = [datetime.date(2001, 1, 1) + datetime.timedelta(k) for k in range(365)]
    texts = [t for d in days for t in (f"{d.month}/{d.day}/{d.year}", f"{d:%d/%m/%Y}", f"{d:%b} {d.day}, {d.year}", f"{d:%B %d, %Y}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = p.with_pseudonyms(docs, "key")
    assert len({r.text for r in new.collect()}) == len(set(texts))
    assert {r.doc_id: r.text for r in p.with_pseudonyms(new, "key", reverse=True).collect()} == dict(enumerate(texts))


def test_numbers_are_permuted(spark):
    from pyspark.sql import functions as F
    got = [r.x for r in spark.range(35).select(p.permuted_number(F.col("id"), 5, 7, "k").alias("x")).collect()]
    assert sorted(got) == list(range(35)) and got != list(range(35))


def test_every_day_of_two_centuries_comes_back(spark):
    days = spark.range(73049).selectExpr("id as doc_id", "cast(date_add(date'1900-01-01', cast(id as int)) as string) as text")
    hidden = p.with_pseudonyms(days, "unset")
    assert hidden.agg(F.count_distinct("text"), F.min("text"), F.max("text")).first()[:] == (73049, "1900-01-01", "2099-12-31")
    assert p.with_pseudonyms(hidden, "unset", reverse=True).exceptAll(days).count() == 0
