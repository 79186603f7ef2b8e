"""Replace personal data in texts with made-up values of the same kind.

E-mail addresses, phone, card, bank account and social security numbers, IP addresses, access
tokens and keys, and names after a form of address are found by their form; in a text that holds such a name, its words are also found
where they stand alone. Each distinct value gets one replacement, drawn from a keyed
hash, so the same person stays the same throughout the corpus. Draws that meet, or that equal
a value found in the corpus, are drawn again: different values stay different and no
replacement points at someone real in the data. A replacement is written the way the value
was: same separators, letter case and check digit, a name of the same gender and script.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantrack.runtime import scratch_folder, written_table

# Forms of address, by the gender that they tell.
MALE = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "г-н", "господин"]
FEMALE = ["Mrs", "Ms", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа", "госпожа"]
EITHER = ["Dr", "Prof"]
# Names that also start sentences or tell months: they are names only right after a form of address.
ORDINARY = ["april", "august", "can", "do", "june", "may", "will"]
# Syllables of the names to draw, by script, and the endings of given names by gender ("e": not told).
SYLLABLES = {
    "latin": "ba del fa gar hol jo kem lin lo mar mi nes no or pel ra ran sol ta tam ver vi wen zo".split(),
    "cyrillic": "ба вел гор дан жек зим ка кор ла лан ма мир не нов ол пет ра рос са сел та том фе яр".split(),
}
ENDINGS = {
    "latin": {"m": "bert do mus nel rik ton vin".split(), "f": "lia lina na netta rina ssa via".split(), "e": "cy ly mi ney ris sy xi".split()},
    "cyrillic": {"m": "дим ил кар лан мир рий слав".split(), "f": "дия лина на рина сия тта яна".split(), "e": "ки ли ни си ша ши ми".split()},
}

# Initials can stand before each word of a name; a possessive 's is not part of it.
_INITIALS = r"(?:\p{Lu}\.[ -]?)*"
_NAME = r"\p{Lu}(?:\p{L}|['-](?=\p{L}{2}))+"
# "M." is a form of address only before two names, as it also ends sentences.
_ADDRESS = rf"(?:(?:(?:{'|'.join(MALE + FEMALE + EITHER)})(?:\. ?| ))+|M\. (?={_NAME} {_NAME}))"
# Small words that belong to a family name: more of them can follow a form of address than a given name.
_PARTICLES, _INNER = (rf"(?:(?:{words}) )*" for words in ("von|van|der|den|zu|af|de|du|di|da|del|della|la|le", "von|van|der|den|zu|af"))
# Phone numbers without a country code, by their groups of digits. Years rule out some that are dates.
_GAP = r"(?: ?[/-] ?|[ .])"
_NATIONAL = [
    r"(?:1[-. ])?(?:\d{3}[-.]\d{3}[-. ]|[2-9]\d\d[ /][2-9]\d\d[-. ])\d{4}(?![-.]\d)",  # 743-555-3824
    rf"0[1-9]\d(?:{_GAP}\d{{6,8}}|\d{{1,2}}{_GAP}\d{{5,8}}|\d\d ?[/-] ?\d{{4}})(?:-\d{{1,4}})?",  # 030 1234567
    rf"0[1-9]\d{{1,3}}{_GAP}(?!(?:19|20)\d\d-\d\d-)(?:\d{{3,4}}(?:[ -]\d{{2,4}}){{1,3}}|\d\d(?:[ -]\d\d){{2,3}})",  # 020 7946 0958
    r"0[1-9][ -](?!(?:19|20)\d\d(?:[ -](?:19|20)\d\d|[01]\d[0-3]\d))(?:\d{7,8}|\d{4}[ -]\d{4})",  # 06-12345678
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",  # 01 23 45 67 89
    r"\(0[1-9]\d{0,3}\) ?\d{3,8}(?:[ -]\d{2,5}){0,3}",  # (0221) 123456
    r"00[1-9]\d{1,2}[ -]\d{2,4}[ /-]\d{5,8}",  # 0049 30 1234567
]
# What access keys of well-known services start with, by the characters that follow.
_CAPITAL_KEYS = "AKIA|ASIA"
_MIXED_KEYS = "gh[opsur]_|github_pat_|glpat-|sk-|sk_live_|sk_test_|pk_live_|xox[abprs]-|AIza"
# The rarer forms first look at a few characters, as most places in a text fail there.
FORMS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "token": r"(?<![\p{L}\d])(?:(?=[a-f]*\d)[0-9a-f]{32,}|(?=[A-F]*\d)[0-9A-F]{32,})(?![\p{L}\d])",
    "access key": rf"(?=[Agpsx][IKShiklo])(?<![\w-])(?:(?:{_CAPITAL_KEYS})[A-Z0-9]{{16}}|(?:{_MIXED_KEYS})(?=[A-Za-z_-]*\d)[\w-]{{20,}})(?![\w-])",
    "iban": r"(?=[A-Z]{2}\d\d)(?<![\p{L}\d])[A-Z]{2}\d\d(?=(?: ?[A-Z0-9]){11,30}(?![\p{L}\d]))(?=(?:[A-Z ]*\d){7})(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\d])",
    "ipv6": r"(?=[0-9A-Fa-f]{1,4}:)(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "social security": r"(?=\d{3}-)(?<!\d)(?<!\d[.,:/-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{3}\) ?)\d{2,8}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    rf"|(?<!\d)(?<!\d[.,:/-])(?:{'|'.join(_NATIONAL)})(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"(?<!\p{{L}}){_ADDRESS}{_PARTICLES}{_INITIALS}{_NAME}(?: {_INNER}{_INITIALS}{_NAME})*",
}
ENTITY = "|".join(FORMS.values())
NUMBERS = ["phone", "card", "social security"]
NAME_KINDS = [f"{place} {script}" for place in ("given", "family") for script in SYLLABLES]
CAPITALS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ"]


def _kind(mention: Column) -> Column:
    out = F.lit("name")
    for kind in reversed(list(FORMS)[:-1]):
        out = F.when(mention.rlike(f"^(?:{FORMS[kind]})$"), kind).otherwise(out)
    return out


def _unit(kind: Column, key: Column, gender: Column) -> Column:
    return F.struct(kind.alias("kind"), key.alias("key"), gender.alias("gender"))


def _without_address(mention: Column) -> Column:
    return F.regexp_replace(mention, f"^{_ADDRESS}", "")


def _name_units(mention: Column) -> Column:
    """Given names by script, if there are several names, and a family name, with the gender that the address tells."""
    words = F.regexp_extract_all(_without_address(mention), F.lit(_NAME), F.lit(0))
    address = F.regexp_extract(mention, r"^[^ .]+", 0)
    gender = F.when(address.isin([*MALE, "M"]), "m").when(address.isin(FEMALE), "f").otherwise("e")
    script = F.when(F.element_at(words, -1).rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    last = F.size(words) - 1
    return F.transform(words, lambda word, k: _unit(
        F.concat(F.when(k == last, "family ").otherwise("given "), script), F.lower(word), F.when(k == last, "e").otherwise(gender)
    ))


def _entities(names: Column) -> Column:
    """The pattern of what to replace in a text that holds these names (in lower case)."""
    # In reverse order, a name comes before any shorter one that it starts with.
    names = F.array_except(names, F.array(*map(F.lit, ORDINARY)))
    known = F.array_join(F.sort_array(names, asc=False), "|")
    word = F.concat(F.lit(rf"{_INITIALS}(?=\p{{Lu}})(?iu:"), known, F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})"), word, F.lit("(?: "), word, F.lit(")*"))).otherwise(ENTITY)


def _units(mention: Column) -> Column:
    """What a mention holds, as kinds and keys that do not depend on how it is written."""
    kind = _kind(mention)
    key = F.when(kind.isin(NUMBERS), F.regexp_replace(mention, r"\D", "")).when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
    key = key.when(kind == "access key", mention).otherwise(F.lower(mention))
    return F.when(kind == "name", _name_units(mention)).otherwise(F.array(_unit(kind, key, F.lit("e"))))


def _random(seed: Column, k: Column, below: int) -> Column:
    return F.pmod(F.xxhash64(seed, k), F.lit(below)).cast("int")


def _pick(words: list[str], seed: Column, k: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), _random(seed, k, len(words)) + 1)


def _each_letter(text: Column, seed: Column) -> Column:
    """A random letter of the same case for each letter and a digit for each digit; the rest stays."""
    letters, digits = [F.lit("abcdefghijklmnopqrstuvwxyz"), F.lit("0123456789")]
    return F.array_join(F.transform(
        F.split(text, ""),
        lambda c, k: F.when(c.rlike(r"\d"), F.substr(digits, _random(seed, k, 10) + 1, F.lit(1)))
        .when(c.rlike(r"\p{Lu}"), F.upper(F.substr(letters, _random(seed, k, 26) + 1, F.lit(1))))
        .when(c.rlike(r"\p{L}"), F.substr(letters, _random(seed, k, 26) + 1, F.lit(1))).otherwise(c),
    ), "")


def _luhn(digits: Column) -> Column:
    """The check sum of card numbers, from 0 to 9; 0 for valid ones."""
    def add(total, k):
        digit = F.substr(digits, -k, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _iban(country: Column, account: Column) -> Column:
    """An account number with its country and the check digits that make it valid."""
    digit = lambda c: F.when(c.rlike(r"\d"), c).otherwise((F.ascii(c) - 55).cast("string"))
    digits = F.array_join(F.transform(F.split(F.concat(account, country, F.lit("00")), ""), digit), "")
    rest = F.aggregate(F.split(digits, ""), F.lit(0), lambda total, c: (total * 10 + c.cast("int")) % 97)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _drawn(key: str, attempt: int) -> Column:
    """The ``attempt``-th draw for a unit (columns ``kind``, ``key`` and ``gender``)."""
    # A keyed digest: without the key, replacements do not lead back to values.
    seed = F.sha2(F.concat_ws("\0", F.lit(key), "kind", "key", F.lit(str(attempt))), 256)
    zero, at = F.lit(0), F.instr("key", "@")
    email = F.concat(_each_letter(F.substr("key", F.lit(1), at), seed), _each_letter(F.lit("mailhost"), F.reverse(seed)), F.lit(".example"))
    digests = F.transform(F.sequence(F.lit(0), F.expr("(length(key) - 1) div 64")), lambda k: F.sha2(F.concat(seed, k.cast("string")), 256))
    token = F.substr(F.array_join(digests, ""), F.lit(1), F.length("key"))
    ip = F.concat_ws(".", _random(seed, zero, 15) + 240, *(_random(seed, F.lit(k), 256) for k in (1, 2, 3)))
    number = F.concat(F.substr("key", F.lit(1), F.lit(1)), _each_letter(F.substr("key", F.lit(2)), seed))
    open_card = F.concat(F.substr(number, F.lit(1), F.length("key") - 1), F.lit("0"))
    card = F.concat(F.substr(number, F.lit(1), F.length("key") - 1), F.pmod(_luhn(F.col("key")) - _luhn(open_card), F.lit(10)))
    out = F.when(F.col("kind") == "email", email).when(F.col("kind") == "token", token)
    # Both kinds of address are from ranges that no machine has.
    ipv6 = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substr(seed, F.lit(k), F.lit(4))) for k in range(1, 25, 4)))
    prefix = F.regexp_extract("key", f"^(?:{_CAPITAL_KEYS}|{_MIXED_KEYS})", 0)
    access_key = F.concat(prefix, _each_letter(F.substr("key", F.length(prefix) + 1), seed))
    iban = _iban(F.substr("key", F.lit(1), F.lit(2)), _each_letter(F.substr("key", F.lit(5)), seed))
    out = out.when(F.col("kind") == "ip", ip).when(F.col("kind") == "ipv6", ipv6).when(F.col("kind") == "card", card)
    out = out.when(F.col("kind").isin(NUMBERS), number).when(F.col("kind") == "access key", access_key).when(F.col("kind") == "iban", iban)
    for script, syllables in SYLLABLES.items():  # later draws are longer, so names never run out
        drawn = [_pick(syllables, seed, F.lit(k)) for k in range(3 + attempt // 2)]
        ending = F.lit("")
        for gender, endings in ENDINGS[script].items():
            ending = F.when(F.col("gender") == gender, _pick(endings, seed, F.lit(-1))).otherwise(ending)
        short = F.when(_random(seed, F.lit(-2), 4) > 0, drawn[0]).otherwise("")
        out = out.when(F.col("kind") == f"given {script}", F.initcap(F.concat(short, *drawn[1:], ending)))
        out = out.when(F.col("kind") == f"family {script}", F.initcap(F.concat(*drawn)))
    return out


def assign_replacements(units: DataFrame, key: str) -> DataFrame:
    """``(kind, key, replacement)`` for distinct units: no two alike, none a unit itself.

    ``units`` has ``kind``, ``key`` and ``gender``; only given names go by the gender (m, f, or e for either).
    """
    folder = scratch_folder(units.sparkSession, "surrogates")
    units = written_table(units, f"{folder}/units")
    originals = units.select("kind", F.col("key").alias("lowered"))
    taken, left, attempt = [], units, 0
    while True:
        drawn = left.withColumn("replacement", _drawn(key, attempt)).withColumn("lowered", F.lower("replacement"))
        free = drawn.join(originals, ["kind", "lowered"], "left_anti")
        for earlier in taken:
            free = free.join(earlier, ["kind", "replacement"], "left_anti")
        first = free.groupBy("kind", "replacement").agg(F.min("key").alias("key"))
        taken.append(written_table(first, f"{folder}/{attempt}"))
        left = written_table(left.join(taken[-1], ["kind", "key"], "left_anti"), f"{folder}/left-{attempt}")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, taken)
        attempt += 1


def _refilled(mention: Column, new: Column, places: str) -> Column:
    """The mention with its characters of the class ``places`` replaced in turn."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def step(state, c):
        place = c.rlike(places)
        return F.struct(
            F.concat(state.text, F.when(place, F.substr(new, state.next, F.lit(1))).otherwise(c)).alias("text"),
            (state.next + place.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(mention, ""), start, step, lambda s: s.text)


def _other_initials(text: Column, seed: Column) -> Column:
    """Each capital moved along its alphabet, as far for the same seed, so different ones stay different."""
    def moved(c):
        out = c
        for letters in CAPITALS:
            by = F.pmod(F.xxhash64(seed), F.lit(len(letters) - 1)).cast("int") + 1
            out = F.when(F.instr(F.lit(letters), c) > 0, F.substr(F.lit(letters * 2), F.instr(F.lit(letters), c) + by, F.lit(1))).otherwise(out)
        return out

    return F.when(text.rlike(r"\p{Lu}"), F.array_join(F.transform(F.split(text, ""), moved), "")).otherwise(text)


def _rewritten_name(mention: Column, known: Column, key: str) -> Column:
    """A name with its words replaced; the form of address and what joins the words stay."""
    name = _without_address(mention)
    units = _name_units(mention)
    seed = F.sha2(F.concat_ws("\0", F.lit(key), F.element_at(units, -1).key), 256)
    words = F.regexp_extract_all(name, F.lit(_NAME), F.lit(0))
    # Where a name stands alone, its gender and place are not told: any known use of the word will do.
    look_up = lambda unit: F.coalesce(*(F.try_element_at(known, F.concat_ws(" ", kind, unit.key)) for kind in (unit.kind, *map(F.lit, NAME_KINDS))))
    new = F.zip_with(words, F.transform(units, look_up), lambda old, made: F.when(F.upper(old) == old, F.upper(made)).otherwise(made))
    joined = F.zip_with(F.split(name, _NAME, -1), new, lambda before, made: F.concat(_other_initials(before, seed), F.coalesce(made, F.lit(""))))
    return F.concat(F.substr(mention, F.lit(1), F.length(mention) - F.length(name)), F.array_join(joined, ""))


def _rewritten(mention: Column, known: Column, key: str) -> Column:
    """A mention with its units replaced, written as before."""
    kind = _kind(mention)
    new = F.element_at(known, F.concat_ws(" ", F.element_at(_units(mention), 1).kind, F.element_at(_units(mention), 1).key))
    upper = F.when(F.upper(mention) == mention, F.upper(new)).otherwise(new)
    out = F.when(kind == "name", _rewritten_name(mention, known, key)).when(kind.isin(NUMBERS), _refilled(mention, new, r"\d"))
    return out.when(kind == "iban", _refilled(mention, new, r"\S")).when(kind == "access key", new).otherwise(upper)


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with replacements in its texts, and their number in a column ``n_replaced``.

    ``key`` is a secret: the same key gives the same replacements for the same corpus. A
    column ``n_replaced`` is replaced; null texts stay null and have none.
    """
    mentions = (
        docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike(ENTITY))
        .select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))).alias("mention"))
        .select("text_hash", F.explode(_units(F.col("mention"))).alias("unit")).select("text_hash", "unit.*").distinct()
    )
    mentions = written_table(mentions, f"{scratch_folder(docs.sparkSession, 'mentions')}/mentions")
    # A name has one gender in the whole corpus, whatever form of address it has in a text.
    more = F.sum(F.when(F.col("gender") == "m", 1).when(F.col("gender") == "f", -1).otherwise(0))
    gender = F.when(more > 0, "m").when(more < 0, "f").otherwise("e").alias("gender")
    replacements = assign_replacements(mentions.groupBy("kind", "key").agg(gender), key)
    entry = F.struct(F.concat_ws(" ", "kind", "key"), "replacement")
    known = (
        mentions.join(replacements, ["kind", "key"])
        .groupBy("text_hash").agg(
            F.map_from_entries(F.collect_set(entry)).alias("known"),
            _entities(F.collect_set(F.when(F.col("kind").isin(NAME_KINDS), F.col("key")))).alias("entities"),
        )
    )
    docs = docs.drop("n_replaced")
    text = F.col("text")
    old = F.zip_with(
        F.split(text, F.col("entities"), -1), F.regexp_extract_all(text, F.col("entities"), F.lit(0)),
        lambda before, mention: F.concat(before, F.when(mention.isNull(), "").otherwise(_rewritten(mention, F.col("known"), key))),
    )
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    done = row.withColumn("text_hash", F.xxhash64("text")).join(known, "text_hash", "left").select(
        "row",
        F.when(F.col("known").isNull(), text).otherwise(F.array_join(old, "")).alias("text"),
        F.when(F.col("known").isNull(), 0).otherwise(F.regexp_count(text, F.col("entities"))).alias("n_replaced"),
    )
    columns = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return done.select(*columns, "n_replaced")


def documents_with_surrogates(spark, tables: str) -> DataFrame:
    """The ``documents`` with personal data replaced.

    The secret is the session's ``spark.plantrack.surrogateKey``; without one, each run draws its own.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key=spark.conf.get("spark.plantrack.surrogateKey", None) or secrets.token_hex(32))
