from __future__ import annotations

import re

from tablecraft.llm import private
from tests.llm.conftest import DOCS


def replaced(spark, texts, key="secret"):
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    return [r["text"] for r in sorted(private.replace_private(spark.createDataFrame(rows, DOCS), key).collect())]


def test_surrogates_keep_type_format_and_coreference(spark):
    # all persons, numbers and keys here are invented for the test
    texts = [
        "Mrs. Ada Lane wrote to Mr. Tom Lane (ada.lane@corp.test), from 10.1.2.3.",
        "ADA.LANE@CORP.TEST called +44 (020) 555-0199; card 4720 8439 5632 7690.",
        'token = "9233a8ecf7c5b09fe5949719b6b82bc439eaaaaa" Господин Иван Петров',
        "Version 1.2.3 of 2024-01-31 costs 1,000,000 for Mr. smith",
    ]
    one, two, three, four = replaced(spark, texts)
    names = re.fullmatch(r"Mrs\. (\w+) (\w+) wrote to Mr\. (\w+) (\w+) \((\S+)\), from (\d+\.\d+\.\d+\.\d+)\.", one)
    assert names[2] == names[4] != "Lane" and names[6] != "10.1.2.3"
    assert names[1].lower() in private.GIVEN["latin"]["f"] and names[3].lower() in private.GIVEN["latin"]["m"]
    later = re.fullmatch(r"(\S+) called (\+44 \(\d{3}\) \d{3}-\d{4}); card (\d{4} \d{4} \d{4} \d{4})\.", two)
    assert later[1] == names[5].upper() and later[3] != "4720 8439 5632 7690" and "555-0199" not in two
    assert re.fullmatch(r'token = "[0-9a-f]{40}" Господин [А-Я]\w+ [А-Я]\w+', three)
    assert "9233a8" not in three and "Петров" not in three
    assert four == texts[3]
    assert replaced(spark, texts) == [one, two, three, four] != replaced(spark, texts, "other")


def test_later_mentions_of_a_name_get_its_surrogate(spark):
    # all persons are invented for the test
    texts = ["Mrs. Ada Lane wrote. Later Ada Lane called; Lane's car, ADA, a lane, Laner.", "Ada Lane", "Mr. Lane's car and Lane."]
    one, two, three = replaced(spark, texts)
    told = re.fullmatch(r"Mrs\. (\w+) (\w+) wrote\. Later (\w+) (\w+) called; (\w+)'s car, (\w+), a lane, Laner\.", one)
    assert told[1] == told[3] != "Ada" and told[2] == told[4] == told[5] != "Lane" and told[6] == told[1].upper()
    assert two == texts[1] and three == f"Mr. {told[2]}'s car and {told[2]}."


def test_national_numbers_are_replaced(spark):
    # all numbers are invented for the test
    numbers = ["123-45-6789", "555 123 4567", "020 7946 0958", "(030) 12345678", "0171/2345678", "01 23 45 67 89", "612 345 678"]
    numbers += ["8 (495) 123-45-67", "12345678Z", "AB 12 34 56 C", "112-233-445 95"]
    plain = ["on 01-02-2024 or 01.02.2024", "1,234,567 of 2024-01-31", "from 1990 to 2024", "1 234 567 people", "0123 4567 8901 2345"]
    found = replaced(spark, [f"No. {n}, see" for n in numbers] + plain)
    shape = lambda t: re.sub("[A-Z]", "A", re.sub(r"\d", "9", t))
    for number, new in zip(numbers, found):
        assert number not in new and shape(new) == shape(f"No. {number}, see")
    assert found[len(numbers) : -1] == plain[:-1]
    assert not set(plain[-1].split()) & set(found[-1].split())


def test_words_of_any_length(spark):
    """Runs without spaces, as in embedded files; all names and addresses are invented for the test."""
    letters, hyphens, labels = "a" * 200_000, "-b" * 200_000, ".c" * 200_000
    texts = [f"Mr. A{letters} left", f"Mr. A{hyphens} left", f"{letters} 1", f"x@d{labels} 1", f"{letters}@corp.test", f"1 {hyphens}@", "@" * 200_000, "Mr. Tom.lane@corp.test"]
    name, hyphened, plain, no_address, address, open_end, signs, glued = replaced(spark, texts)
    assert name.startswith("Mr. ") and name.endswith(" left") and letters not in name and hyphens not in hyphened
    assert (plain, open_end, signs) == (texts[2], texts[5], texts[6]) and no_address.endswith(" 1")
    assert address.endswith("@mail.example.org") and "lane@corp" not in glued


def test_distinct_entities_stay_distinct(spark):
    """All addresses of one short form: many first draws collide."""
    text = " ".join(f"a{i:02d}@x.test" for i in range(100)) + " " + " ".join(f"Mr. {c}x" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    (new,) = replaced(spark, [text])
    assert len(set(new.split())) == len(set(text.split())) and not set(re.findall(r"\S+@\S+", text)) & set(new.split())


def test_other_rows_and_columns_are_unchanged(clashing_docs, no_docs):
    done = private.replace_private(clashing_docs, "k")
    assert done.columns == clashing_docs.columns
    assert sorted(map(repr, done.collect())) == sorted(map(repr, clashing_docs.collect()))
    assert private.replace_private(no_docs, "k").count() == 0
