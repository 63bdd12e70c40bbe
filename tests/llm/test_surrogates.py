"""Surrogates for personal data; all people, numbers and addresses are made up for the test."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from aerotide.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, made_up_docs

TEXT = ("Write to Anna.Lee7@mail.example.com or anna.lee7@mail.example.com, call +1 (212) 555-0147 or +1 212-555-0147, "
        "from 10.20.30.40. Card 4111 1111 1111 1111, Mrs. Maria Kovač met Herr Kovač and госпожа Иванова.")


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCUMENT_SCHEMA)
    return [r.text for r in replace_personal_data(docs, key).orderBy("doc_id").collect()]


def valid_card(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_formats_and_coreference(spark):
    new, other = replaced(spark, [TEXT, "again: ANNA.LEE7@MAIL.EXAMPLE.COM"])
    shape = re.compile(
        r"Write to ([A-Z][a-z]+\.[a-z]+\d@[a-z]+\.[a-z]+\.com) or ([a-z]+\.[a-z]+\d@[a-z]+\.[a-z]+\.com), call \+1 \((\d{3})\) (\d{3})-(\d{4}) "
        r"or \+1 (\d{3})-(\d{3})-(\d{4}), from (\d+\.\d+\.\d+\.\d+)\. Card (\d{4} \d{4} \d{4} \d{4}), Mrs\. ([A-Z]\w+a) ([A-Z]\w+č) met "
        r"Herr ([A-Z]\w+č) and госпожа ([А-Я][а-я]+а)\.")
    got = shape.fullmatch(new)
    assert got, new
    assert got[1].lower() == got[2] and other == f"again: {got[2].upper()}"
    assert got.group(3, 4, 5) == got.group(6, 7, 8) and got[12] == got[13]
    assert valid_card(got[10].replace(" ", ""))
    for old in ("anna", "555-0147", "10.20.30.40", "1111 1111", "Maria", "Kovač", "Иванова"):
        assert old not in new
    assert replaced(spark, [TEXT])[0] == new  # the same key gives the same surrogates
    assert replaced(spark, [TEXT], "another key")[0] != new


def test_later_mentions_of_a_name(spark):
    texts = ["Mrs. Maria Kovač came. Kovač left, and KOVAČ's mail to Éva@x.example stayed. The Rest too.", "Kovač is a word here.",
             "Herr Dr. Weber, Prof. Lang; my name is Olga. Pia Roth <pia@x.example> wrote. Weber, Lang, Olga and Roth agree.",
             "5 Elm Dr. The house. The door."]
    one, two, three, four = replaced(spark, texts)
    got = re.fullmatch(r"Mrs\. ([A-Z]\w+a) ([A-Z]\w+č) came\. (\w+) left, and (\w+)'s mail to \S+ stayed\. The Rest too\.", one)
    assert got and got[2] == got[3] and got[4] == got[2].upper() and "Kovač" not in one, one
    assert two == texts[1]
    got = re.fullmatch(r"Herr Dr\. (\w+), Prof\. (\w+); my name is (\w+)\. (\w+) (\w+) <\S+> wrote\. (\w+), (\w+), (\w+) and (\w+) agree\.", three)
    assert got and got.group(1, 2, 3, 5) == got.group(6, 7, 8, 9), three
    assert not set(got.groups()) & {"Weber", "Lang", "Olga", "Pia", "Roth"}
    assert four.endswith(" house. The door.")


def test_names_keep_their_script(spark):
    names = {"Greek": "Παπαδόπουλος", "Armenian": "Հակոբյան", "Cyrillic": "Щёголев", "Latin": "Østergård"}
    found = replaced(spark, [f"Mr. {name} and κυρία {name}." for name in names.values()])
    for name, text in zip(names.values(), found):
        one, two = re.fullmatch(r"Mr\. (\w+) and κυρία (\w+)\.", text).groups()
        scripts = {unicodedata.name(c).split()[0] for c in one}
        assert one == two != name and len(one) >= len(name) and scripts == {unicodedata.name(name[0]).split()[0]}, text


def test_phone_numbers_beside_other_numbers(spark):
    phones = ["555-123-4567", "212.555.0147", "030 12345678", "06 12 34 56 78", "+33 6 12 34 56 78", "020 7946 0958", "+7 912 345-67-89", "+4930123456", "078-05-1120"]
    others = ["2024-01-15", "01.02.2024 12:30", "15.01.2024", "01/2024 1500 EUR", "v1.2.3", "10.12.3456", "1 234 567 890 EUR", "$1,234,567.89", "12 500 000", "3.14159265"]
    found = replaced(spark, [f"call {p}, or not" for p in phones] + [f"see {o}, or not" for o in others])
    for old, new in zip(phones, found):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {old}, or not") and old not in new
        assert sum(a != b for a, b in zip(new, f"call {old}, or not")) >= 4, new
    assert found[len(phones):] == [f"see {o}, or not" for o in others]


def test_surrogates_stay_distinct_when_draws_collide(spark):
    # More short names than a first draw can keep apart.
    names = [a + b + c for a in "bcdfghjklm" for b in "aeiou" for c in "nt"] + [a + b + "ς" for a in "βγδζθκλμ" for b in "αεηιου"]
    entities = spark.createDataFrame([("name", n, 0) for n in names], "kind string, value string, country int")
    rows = assign_surrogates(entities, "k").collect()
    assert sorted(r.value for r in rows) == sorted(names)
    assert len({r.surrogate for r in rows}) == len(names) and not {r.surrogate for r in rows} & set(names)
    assert all((r.surrogate[0] > "z") == (r.value[0] > "z") for r in rows)


def test_clean_and_odd_documents_stay(spark):
    pairs = made_up_docs(2) + [(5, "v 1.2.3 costs 12345 in 2024, see 3.14; Mr. and ms x@y"), (None, None), (5, "12:30 a-b")]
    docs = documents(spark, pairs).withColumn("n_replaced", F.lit("old")).withColumn("place", F.lit(1))
    found = replace_personal_data(docs, "k")
    assert set(found.columns) == set(docs.columns)
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(pairs, key=str)
    assert found.where("n_replaced > 0").isEmpty()
    assert replace_personal_data(documents(spark, []), "k").collect() == []
