"""Replacing personal data by surrogates that keep type, format and identity.

E-mail addresses, telephone numbers, network addresses, account numbers and
names of persons are found by one regular expression; surnames found once in a
text are then replaced wherever they stand alone in it. Every distinct entity
of the corpus gets one surrogate, derived from a secret key, so mentions of
one person or account stay mentions of one. Digits become digits, letters
become letters of the same script and case, given names become given names of
the same gender, and a valid check digit stays valid. A surrogate that two entities share, or that is itself an
entity of the corpus, is drawn anew until all are distinct; after a few draws
it gets longer each time, as short entities have few surrogates of their length.

All steps are Spark SQL expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memtier.llm.staging import stage

#: Given names by gender and script; a name is replaced by another of its line.
GIVEN_NAMES = (
    ("Anna", "Claire", "Emma", "Julia", "Laura", "Lucy", "Maria", "Mary", "Sarah", "Sofia", "Susan", "Teresa"),
    ("Carlos", "David", "Hans", "James", "John", "Juan", "Louis", "Michael", "Paul", "Peter", "Robert", "Thomas"),
    ("Анна", "Елена", "Мария", "Наталья", "Ольга", "Татьяна"),
    ("Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Сергей"),
)
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Madame", "Monsieur", "Señor", "Señora", "Господин", "Госпожа")

_EDGE, _END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
_EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
_NOT_VERSION = r"(?<!(?:[Vv]ersion|[Vv]er\.|[Rr]elease) )"
_GROUP = "[0-9A-Fa-f]{1,4}"
_ADDRESS_6 = rf"(?=[A-Fa-f:]*\d)(?:{_GROUP}(?::{_GROUP}){{7}}|{_GROUP}(?::{_GROUP}){{0,5}}:(?::{_GROUP}){{1,6}})(?!:)"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,5}|\+\d{1,3}(?:[ .-]?\d{2,5}){2,5}|\d{3}[.-]\d{3}[.-]\d{4}"
_CARD = r"\d{4}(?:[ -]\d{4}){3}|\d{14,19}|4\d{12}"  # other numbers of 13 digits are mostly times in milliseconds
_ACCOUNT = rf"{_CARD}|\d{{3}}-\d{{2}}-\d{{4}}"
_PERSON = rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(n for line in GIVEN_NAMES for n in line)}) \p{{Lu}}[\p{{L}}'-]+"
#: Every alternative starts at the edge of a word, so the expression fails fast inside one.
ENTITY = rf"(?<![\p{{L}}\p{{N}}.+])(?:{_NOT_VERSION}{_ADDRESS}|{_ADDRESS_6}|{_PHONE}|{_ACCOUNT}|{_PERSON}|{_EMAIL}){_END}"

#: Redraws of a surrogate before it may be longer than its entity.
SAME_LENGTH_DRAWS = 3

_HEX = "0123456789abcdef"
_DIGITS = "0123456789012345"
#: Consonants and vowels that stand for the sixteen hexadecimal digits.
_SCRIPTS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфхч", "аеиоуаеиоуаеиоуа"),
    r"\p{IsGreek}": ("βγδζθκλμνξπρστφχ", "αειουαειουαειουα"),
    r"\p{L}": ("bcdfghjklmnprstv", "aeiouaeiouaeioua"),
}


def _given_name_map(key: str) -> Column:
    """Each given name with the next of its line in an order that the key decides."""
    pairs = []
    for line in GIVEN_NAMES:
        order = sorted(line, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        pairs += zip(order, order[1:] + order[:1], strict=True)
    return F.create_map(*(F.lit(name) for pair in pairs for name in pair))


def _reshaped(entity: Column, stream: Column) -> Column:
    """The entity with digits and letters drawn from a stream of hexadecimal digits."""

    def drawn(alphabet: str, place: Column) -> Column:
        return F.substring(F.translate(stream, _HEX, alphabet), F.pmod(place, F.lit(64)) + 1, F.lit(1))

    def replaced(c: Column, place: Column) -> Column:
        letter = F.lit(None).cast("string")
        for script, (consonants, vowels) in reversed(_SCRIPTS.items()):
            sound = F.when(place % 2 == 0, drawn(consonants, place)).otherwise(drawn(vowels, place))
            letter = F.when(c.rlike(script), F.when(c.rlike(r"\p{Lu}"), F.upper(sound)).otherwise(sound)).otherwise(letter)
        return F.when(c.rlike("[0-9]"), drawn(_DIGITS, place)).otherwise(F.coalesce(letter, c))

    return F.array_join(F.transform(F.split(entity, ""), replaced), "")


def _checked(entity: Column, surrogate: Column) -> Column:
    """The surrogate of a card number, with a check digit that is right if the entity's is."""
    plain = lambda number: F.regexp_replace(number, "[ -]", "")
    start = surrogate.substr(F.lit(1), F.length(surrogate) - 1)
    digits = F.array(*(F.lit(str(d)) for d in range(10)))
    right = F.filter(digits, lambda d: F.call_function("luhn_check", F.concat(plain(start), d)))
    return F.when(F.call_function("luhn_check", plain(entity)), F.concat(start, right[0])).otherwise(surrogate)


def _lengthened(entity: Column, more: Column) -> Column:
    """The entity with the end of its first word, or of its digits, repeated ``more`` times."""
    head = F.when(entity.rlike(r"\p{L}"), F.regexp_extract(entity, r"^[^\p{L}\p{N}]*[\p{L}\p{N}]+", 0)).otherwise(entity)
    longer = F.concat(head, F.repeat(F.right(head, F.lit(1)), more), entity.substr(F.length(head) + 1, F.length(entity)))
    return F.when((more > 0) & ~entity.rlike(rf"^{_ADDRESS}$"), longer).otherwise(entity)


def _draw(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity at the given attempt."""
    secret = lambda value: F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), value), 256)
    stream, original = secret(entity), entity
    entity = _lengthened(entity, attempt - SAME_LENGTH_DRAWS)
    octet = lambda i: F.conv(F.substring(stream, 2 * i + 1, 2), 16, 10)
    address = F.concat_ws(".", *(octet(i) for i in range(4)))
    address_6 = F.concat_ws(":", *(F.substring(stream, 4 * i + 1, 4) for i in range(8)))
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])", 0)
    domain = F.regexp_extract(entity, r"\.[^.@]+$", 0)
    kept_end = lambda end: F.concat(_reshaped(entity.substr(F.lit(1), F.length(entity) - F.length(end)), stream), end)
    phone = F.concat(country, _reshaped(entity.substr(F.length(country) + 1, F.length(entity)), stream))
    return (
        F.when(entity.contains("@"), kept_end(domain))
        .when(entity.rlike(rf"^{_ADDRESS}$"), address)
        .when(original.rlike(rf"^(?:{_ADDRESS_6})$"), address_6)
        .when(entity.startswith("+"), phone)
        .when(original.rlike(rf"^(?:{_CARD})$"), _checked(original, _reshaped(entity, stream)))
        .otherwise(_reshaped(entity, stream))
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``entity`` with a ``surrogate`` that no other entity has or is."""
    table = stage(
        entities.distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", _draw(F.col("entity"), F.col("attempt"), key)),
        "surrogates",
    )
    while True:
        claims = table.select("surrogate", "entity", F.lit(1).alias("drawn")).union(
            table.select(F.col("entity"), F.col("entity"), F.lit(0))
        )
        first = Window.partitionBy("surrogate").orderBy("drawn", "entity")
        taken = claims.withColumn("place", F.row_number().over(first)).where("drawn = 1 and place > 1")
        taken = stage(taken.select("entity", F.lit(True).alias("again")), "surrogate-collisions")
        if taken.isEmpty():
            return table.select("entity", "surrogate")
        attempt = F.col("attempt") + F.when(F.col("again"), 1).otherwise(0)
        table = stage(
            table.join(taken, "entity", "left")
            .select("entity", attempt.alias("attempt"), "surrogate", "again")
            .withColumn("surrogate", F.when(F.col("again"), _draw(F.col("entity"), F.col("attempt"), key)).otherwise(F.col("surrogate")))
            .drop("again"),
            "surrogates",
        )


def _with_bare_names(texts: DataFrame) -> DataFrame:
    """Replaces the surnames in ``names`` (entity, surrogate) where they stand alone in ``woven``.

    One pass over the text for all its names, longest first. Surrogates are no
    entities, so those set before stay.
    """
    alternatives = F.array_join(F.transform("names", lambda n: n["entity"]), "|")
    pattern = F.concat(F.lit(rf"{_EDGE}(?=\p{{Lu}})(?:"), alternatives, F.lit(f"){_END}"))
    by_name = F.map_from_entries(F.transform("names", lambda n: F.struct(n["entity"], n["surrogate"])))
    named = F.size("names") > 0
    found = F.regexp_extract_all("woven", F.col("pattern"), F.lit(0))
    bare = F.transform("bare", lambda name: F.try_element_at(F.col("by_name"), name))
    pieces = F.zip_with(F.split("woven", F.col("pattern"), -1), bare, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    return (
        texts.withColumn("pattern", F.when(named, pattern))
        .withColumn("by_name", F.when(named, by_name))
        .withColumn("bare", F.when(named, found))
        .withColumn("woven", F.when(F.size("bare") > 0, F.array_join(pieces, "")).otherwise(F.col("woven")))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data replaced.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id,
    text and n_entities, the number of replaced mentions. Texts without
    personal data, null and empty ones included, come back unchanged; repeated
    rows are kept and treated alike. An empty table gives no rows.
    """
    # 128 bits, as two documents that shared 64 would get each other's surrogates
    document = F.struct(F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id"))
    given = docs.select("doc_id", "text", document.alias("document"))
    names = _given_name_map(key)
    is_person = F.col("mention").rlike(r"^\p{L}[^@]*$")
    head = F.when(is_person, F.regexp_extract("mention", r"^\S+ ", 0)).otherwise("")
    mentions = stage(
        given.select("document", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("place", "mention"))
        .distinct()
        .withColumn("head", head)
        .select("document", "place", "head", F.expr("substring(mention, length(head) + 1)").alias("entity")),
        "mentions",
    )
    surrogates = distinct_surrogates(mentions.select("entity"), key)
    new_head = F.coalesce(F.concat(F.try_element_at(names, F.rtrim("head")), F.lit(" ")), F.col("head"))
    given_names = [name for line in GIVEN_NAMES for name in line]
    surname = F.col("entity").rlike(r"^\p{Lu}[\p{L}'-]+$") & ~F.col("entity").isin(given_names)
    longest_first = F.struct((-F.length("entity")).alias("order"), "entity", "surrogate")
    replacements = (
        mentions.join(surrogates, "entity")
        .groupBy("document")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", F.concat(new_head, "surrogate").alias("new")))).alias("new"),
            F.array_sort(F.collect_set(F.when(surname, longest_first))).alias("names"),
        )
    )
    pieces = F.split("text", ENTITY, -1)
    woven = F.array_join(F.zip_with(pieces, F.col("new.new"), lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    # one plan at every size, not a broadcast while replacements are few
    replaced = given.join(stage(replacements, "replacements").hint("merge"), "document", "left").withColumn(
        "woven", F.when(F.col("new").isNotNull(), woven).otherwise(F.col("text"))
    )
    count = lambda mentions: F.coalesce(F.greatest(F.size(mentions), F.lit(0)), F.lit(0))
    return _with_bare_names(replaced).select(
        "doc_id", F.col("woven").alias("text"), (count("new") + count("bare")).alias("n_entities")
    )
