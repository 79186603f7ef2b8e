"""Personal data replaced. All people, numbers and tokens are made up for the test."""

import re

from pyspark.sql import functions as F

from plantrack.llm.surrogates import assign_replacements, replace_personal_data

TEXT = (
    "Write to anna.b7@mail.example.com or call +1 (743) 555-3824. Card 4785 3805-92391139, from 70.23.22.57. "
    'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" Frau Anna Schmidt and Herr Schmidt, г-жа Ольга Петрова.'
)


def luhn(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10


def run(spark, texts, key="k"):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    return [(r.text, r.n_replaced) for r in replace_personal_data(df, key).orderBy("doc_id").collect()]


def test_replacements_keep_type_and_format(spark):
    ((text, n), (again, _)) = run(spark, [TEXT, "x " + TEXT])
    assert n == 8 and again == "x " + text
    pattern = (
        r"Write to ([a-z]{4}\.[a-z]\d@[a-z]{8}\.example) or call \+1 \((\d{3})\) (\d{3})-(\d{4})\. Card (4\d{3} \d{4}-\d{8}), from ([\d.]+)\. "
        r'token = "([0-9a-f]{40})" Frau (\w+) (\w+) and Herr (\w+), г-жа (\w+) (\w+)\.'
    )
    made = re.fullmatch(pattern, text)
    assert made and made[9] == made[10] != "Schmidt"
    assert luhn(re.sub(r"\D", "", made[5])) == luhn("4785380592391139")
    assert all(re.fullmatch(r"[А-я]+", made[k]) for k in (11, 12))
    for old in ("anna.b7", "743", "3824", "92391139", "70.23.22.57", "24be64", "Schmidt", "Петрова"):
        assert old not in text
    assert run(spark, [TEXT]) == [(text, 8)] and run(spark, [TEXT], "other")[0][0] != text


def test_other_text_and_odd_rows_stay(spark):
    clean = ["", None, "Version 3. Section 4.0. On 12 May 2021, 1,000,000 a@b", "a" * 300_000, "1.2.3.4.5 and 123456789012"]
    assert run(spark, clean) == [(t, 0) for t in clean]
    df = spark.createDataFrame([("ip 1.2.3.4", "x", 7, "h")], "text string, n_replaced string, known int, text_hash string")
    row = replace_personal_data(df, "k").first()
    assert (row.known, row.text_hash, row.n_replaced) == (7, "h", 1) and row.text != "ip 1.2.3.4"
    assert replace_personal_data(df.limit(0), "k").collect() == []


def test_writing_does_not_hide_who_is_meant(spark):
    (text, _), = run(spark, ["A.B@X.EXAMPLE.COM a.b@x.example.com +49 30 1234567 +49-30-1234567"])
    one, two, *phones = re.split(r" (?=[a-z+])", text)
    assert one == two.upper() and re.sub(r"\D", "", phones[0]) == re.sub(r"\D", "", phones[1])


def test_national_phone_numbers_are_replaced_and_other_numbers_stay(spark):
    phones = [
        "743-555-3824", "743.555.3824", "743 555 3824", "1-743-555-3824", "030 1234567", "030/1234567", "0171-1234567", "08151/1234", "(0221) 123456",
        "020 7946 0958", "044 668 18 00", "01632 960 983", "06-12345678", "02 9374 4000", "01 23 45 67 89", "01.23.45.67.89", "0049 30 1234567",
    ]
    for phone, (text, n) in zip(phones, run(spark, [f"Call {p}, or write." for p in phones]), strict=True):
        assert n == 1 and phone not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {phone}, or write.")
    others = [
        "2021-05-12", "12.05.2021", "05.12.2021 10:30", "05/12/2021", "05-12-2021", "05 2021", "2021-05-12 08:15:30.123456", "No. 015 2021-05-12",
        "05 2021 2022", "v2.10.345", "10.0.19041.4529", "1,234,567", "1 234 567", "743 555 382", "1234567890", "0.743 5553824", "120 140 2021", "01067 2021",
    ]
    assert run(spark, others) == [(t, 0) for t in others]


def test_names_are_replaced_wherever_the_text_repeats_them(spark):
    texts = [
        "Frau Anna Schmidt called. Schmidt will write; ask Anna Schmidt. SCHMIDT's desk, Schmidthaus, a schmidt.",
        "Dr Martin Luther King and Mr J. Smith met Mr K. Smith. Luther left. J. Smith's car. Herr Prof. Dr. Weber",
        "Schmidt and King are not named here.",
    ]
    (one, n), (two, m), other = run(spark, texts)
    made = re.fullmatch(r"Frau (\w+) (\w+) called\. (\w+) will write; ask (\w+) (\w+)\. ([A-Z]+)'s desk, Schmidthaus, a schmidt\.", one)
    assert made and n == 4 and made[1] == made[4] != "Anna" and made[2] == made[3] == made[5] == made[6].title() != "Schmidt"
    made = re.fullmatch(
        r"Dr (\w+) (\w+) (\w+) and Mr (\w)\. (\w+) met Mr (\w)\. (\w+)\. (\w+) left\. (\w)\. (\w+)'s car\. Herr Prof\. Dr\. (\w+)", two
    )
    assert made and m == 6 and made[2] == made[8] and made[5] == made[7] == made[10]
    assert made[4] == made[9] != made[6] and made[4] != "J" and made[6] != "K"
    assert not re.search("Martin Luther|King|Luther|Smith|Weber", two) and other == (texts[2], 0)


def test_one_person_keeps_one_name_whatever_the_form_of_address(spark):
    (text, n), (other, _) = run(spark, ["Frau Anna Schmidt came. Later Dr Anna Schmidt left.", "M. Jean Dupont et Mme Marie Dupont. Herr von Braun."])
    made = re.fullmatch(r"Frau (\w+ \w+) came\. Later Dr (\w+ \w+) left\.", text)
    assert made and n == 2 and made[1] == made[2] and not re.search("Anna|Schmidt", text)
    made = re.fullmatch(r"M\. (\w+) (\w+) et Mme (\w+) (\w+)\. Herr von (\w+)\.", other)
    assert made and made[2] == made[4] and not re.search("Jean|Dupont|Marie|Braun", other)


def test_tokens_of_any_length_are_replaced(spark):
    token = "0f9a" * 32
    (text, n), = run(spark, [f"key {token} end"])
    assert n == 1 and re.fullmatch("key [0-9a-f]{128} end", text) and token not in text


def test_account_numbers_addresses_and_access_keys(spark):
    def valid(iban):
        return int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", ""))) % 97 == 1

    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947"]
    for old, (text, n) in zip(ibans, run(spark, [f"IBAN {x}, thanks" for x in ibans]), strict=True):
        new = text.removeprefix("IBAN ").removesuffix(", thanks")
        assert n == 1 and new != old and new[:2] == old[:2] and valid(new.replace(" ", ""))
        assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", new)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", old))
    others = {
        "AKIA" + "Q7ZB" * 4: "AKIA[A-Z]\\d[A-Z]{3}\\d[A-Z]{3}\\d[A-Z]{3}\\d[A-Z]{2}", "ghp_" + "aB3d" * 9: "ghp_(?:[a-z][A-Z]\\d[a-z]){9}",
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334": "2001:db8(?::[0-9a-f]{4}){6}", "fe80::1a2b": "2001:db8(?::[0-9a-f]{4}){6}",
        "536-22-8711": r"5\d\d-\d\d-\d{4}",
    }
    for (old, new), (text, n) in zip(others.items(), run(spark, [f"({x}) x" for x in others]), strict=True):
        assert n == 1 and old not in text and re.fullmatch(rf"\({new}\) x", text), text
    clean = ["std::vector, abc::def, 12:30:45, 00:1a:2b:3c:4d:5e", "task-based sk-learn-compatible-estimators", "AB12 and CD34 EFGH", "000-12-3456"]
    assert run(spark, clean) == [(t, 0) for t in clean]


def test_ordinary_words_stay_where_they_are_no_names(spark):
    (text, n), = run(spark, ["May Ms May Day come in May? Day will. Will Mr Will Hart? Hart may."])
    made = re.fullmatch(r"May Ms (\w+) (\w+) come in May\? (\w+) will\. Will Mr (\w+) (\w+)\? (\w+) may\.", text)
    assert made and n == 4 and made[2] == made[3] != "Day" and made[5] == made[6] != "Hart" and made[1] != "May" and made[4] != "Will"


def test_replacements_are_distinct_and_new(spark):
    """10,000 given names of each script, and two that are draws for others: no two alike, no patchwork."""
    names = spark.range(10_000).select(F.concat(F.lit("name"), "id").alias("key"), F.element_at(F.array(*map(F.lit, "mfe")), (F.col("id") % 3 + 1).cast("int")).alias("gender"))
    names = names.crossJoin(spark.createDataFrame([("given latin",), ("given cyrillic",)], "kind string")).select("kind", "key", "gender")
    first = assign_replacements(names, "k").where("kind = 'given latin'").orderBy("key").limit(2).collect()
    real = spark.createDataFrame([("given latin", r.replacement.lower(), "f") for r in first], names.schema)
    got = assign_replacements(names.union(real), "k").collect()
    made = {r.replacement for r in got}
    assert len(got) == len(made) == 20_002 and not made & {r.replacement for r in first}
    assert all(re.fullmatch(r"[A-ZА-Я][a-zа-яё]{3,16}", name) for name in made)
