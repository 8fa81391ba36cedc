"""Replacing personal data and secrets by surrogates of the same kind.

One pattern finds the entities.  Every distinct entity of the corpus gets one surrogate, made from a keyed hash: the
same person keeps one name in all documents, and two never share one.  Surrogates have the form of what they replace:
punctuation, number of digits, upper case, a name's script and gender.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carekpi.session import cut_lineage

# Titles that announce a name, by gender; the last tell none.
FEMALE = "Mrs|Ms|Miss|Frau|Mme|Mlle|Madame|Mademoiselle|Sra|Srta|Señora|Señorita|Dra|г-жа|госпожа"
MALE = "Mr|Herr|Herrn|Monsieur|Sr|Señor|г-н|господин"
NEUTRAL = "Dr|Prof|Doctor|Professor|Doktor|Docteur|Professeur|Profesor|Profesora|д-р|проф|доктор|профессор"
TITLE = f"{FEMALE}|{MALE}|{NEUTRAL}"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))+"  # without a possessive 's
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = rf"(?<!\d\.){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}(?![\w]|\.\d)"
CARD = r"(?:\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w)"
# Numbers without a country code or brackets need separators, in groups that dates, prices and versions do not have.
_NATIONAL = (
    r"(?<!\d[.,/-])(?:(?:1[ .-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"  # 555-123-4567
    r"|(?:8[ -])?\d{3}[ -]\d{2,3}[ -]\d\d[ -]\d\d"  # 612 34 56 78, 8 912 345-67-89
    r"|0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"  # 06 12 34 56 78
    r"|0\d{1,4}[ -]\d{3,4}[ -]\d{3,4}|0\d{2,4}(?:[ -]\d\d){3,4}|0\d{2,4}[ /-]\d{6,8})(?![.,-]?\d)"  # 020 7946 0958, 0470 12 34 56, 0171/2345678
)
PHONE = (
    r"(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]\d\d){2}"
    r"|(?:\+\d{1,3}[ .-]?)?\([1-9]\d{0,3}\)[ .-]?\d{2,4}[ .-]?\d{3,4}"
    r"|(?:\+[1-9]\d{0,2}[ .-]?|00[1-9]\d{0,2}[ .-])(?:\(0\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    r"|(?:\+\d{1,3}[ .-]?)?\(\d{1,4}\)[ .-]?\d{2,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}"
    rf"|{_NATIONAL})(?!\w)"
)
IBAN = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
SOCIAL_SECURITY = r"(?<!\d-)(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!-?\w)"
_HEX = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])"
# Cheap conditions stand first, here and below, as the long look behind would slow down every word.
SECRET = r"(?:AKIA[A-Z0-9]{16}(?!\w)|(?=[A-Za-z0-9+/_-]{8})(?<=[=:] {0,2}[\"']?)(?<=(?i:password|passwd|secret|token|api_key) {0,2}[=:] {0,2}[\"']?)[A-Za-z0-9+/_-]{8,})"
# Group 1 is a woman's given name, group 2 a man's; a name without a group is a family name, or follows a neutral title.
NAME = (
    rf"(?=\p{{Lu}})(?!(?:{TITLE})(?!\p{{L}}))(?:(?<=(?<!\p{{L}})(?:{FEMALE})\.? )({_WORD})(?= \p{{Lu}}\p{{L}})"
    rf"|(?<=(?<!\p{{L}})(?:{MALE})\.? )({_WORD})(?= \p{{Lu}}\p{{L}})"
    rf"|(?<=(?<!\p{{L}})(?:{TITLE})\.? (?:\p{{Lu}}[\p{{L}}'’-]{{1,30}} )?){_WORD})"
)
_START, _END = r"(?<![\p{L}\p{N}_])", r"(?![\p{L}\p{N}_])"
ENTITY = rf"{_START}(?:{EMAIL}|{SECRET}|(?=[\d+(])(?:{ADDRESS}|{CARD}|{SOCIAL_SECURITY}|{PHONE})|{IBAN}|{ADDRESS_6}|{NAME})"

SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "lu", "ma", "ne", "pi", "ro", "su", "ta", "ve", "ki", "do", "la", "mi"],
    "cyrillic": ["ба", "де", "фи", "го", "лу", "ма", "не", "пи", "ро", "су", "та", "ве", "ки", "до", "ла", "ми"],
}
ENDINGS = {"latin": {"female": "na", "male": "n", "family": "ler"}, "cyrillic": {"female": "на", "male": "н", "family": "ков"}}


def entity_or_name(names: Column) -> Column:
    """The pattern of a document's entities: ``ENTITY``, and its ``names`` wherever they stand as capitalised words."""
    mention = F.concat(F.lit(rf"{ENTITY}|{_START}(?=\p{{Lu}})(?iu:"), F.array_join(names, "|"), F.lit(f"){_END}"))
    return F.when(F.size(names) > 0, mention).otherwise(F.lit(ENTITY))


def entity_kind(match: Column, female: Column, male: Column, names: Column) -> Column:
    """The kind of a match, given the first two groups of ``ENTITY`` and the document's names in lower case."""
    return (
        F.when(female != "", "female")
        .when(male != "", "male")
        .when(match.contains("@"), "email")
        .when(match.rlike(rf"^{ADDRESS}$"), "address")
        .when(match.rlike(rf"^{CARD}$"), "card")
        .when(match.rlike(rf"^{PHONE}$"), "phone")
        .when(F.array_contains(names, F.lower(match)), "family")
        .otherwise("secret")
    )


def _digit(hashed: Column, i: Column) -> Column:
    """The i-th number from 0 to 15 of a hash in hexadecimal digits."""
    return F.conv(F.substring(hashed, i % 64 + 1, F.lit(1)), 16, 10).cast("int")


def _same_form(value: Column, hashed: Column) -> Column:
    """Other digits for digits and other letters for ASCII letters; all else stays.  Hexadecimal text stays so."""
    letters = F.when(value.rlike("^[0-9a-f:]+$"), "abcdefabcdefabcd").otherwise("abcdefghkmnprstw")
    letter = lambda i: F.substring(letters, _digit(hashed, i) + 1, F.lit(1))
    number = lambda i: (F.conv(F.substring(hashed, i % 61 + 1, F.lit(4)), 16, 10).cast("int") % 10).cast("string")
    signs = F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("^[0-9]$"), number(i)).when(c.rlike("^[a-z]$"), letter(i)).otherwise(c))
    return F.array_join(signs, "")


def _luhn(digits: Column) -> Column:
    """The checksum of a card number modulo 10; 0 for a valid one."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, c.cast("int") * 2).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10


def _card(value: Column) -> Column:
    """The digits drawn for a card number; one with a valid check digit gets a valid one."""
    digits = lambda v: F.regexp_replace(v, "[ -]", "")
    zero = F.concat(F.expr("substring(drawn, 1, length(drawn) - 1)"), F.lit("0"))
    checked = F.concat(F.expr("substring(drawn, 1, length(drawn) - 1)"), ((10 - _luhn(digits(zero))) % 10).cast("string"))
    return F.when(_luhn(digits(value)) == 0, checked).otherwise(F.col("drawn"))


def _name(value: Column, kind: Column, hashed: Column, attempt: int) -> Column:
    """Three syllables, one more for each attempt, and an ending for the kind of name, in the script of ``value``."""

    def of(script: str) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))
        drawn = F.concat(*[syllables[_digit(hashed, F.lit(i))] for i in range(3 + attempt)])
        ending = F.lit("")
        for name, end in ENDINGS[script].items():
            ending = F.when(kind == name, end).otherwise(ending)
        return F.concat(drawn, ending)

    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def draw_surrogates(entities: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add one surrogate for each (kind, value), which depends on these, the key and the attempt."""
    hashed, kind, value = F.col("hashed"), F.col("kind"), F.col("value")
    octets = [F.conv(F.substring(hashed, F.lit(2 * i + 1), F.lit(2)), 16, 10) for i in range(4)]
    local = F.concat(_same_form(F.substring_index(value, "@", 1), hashed), F.substring(hashed, F.lit(33), F.lit(4 * attempt)))
    drawn = entities.withColumn("hashed", F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "value", F.lit(str(attempt))), 256)).withColumn("drawn", _same_form(value, hashed))
    surrogate = (
        F.when(kind.isin("female", "male", "family"), _name(value, kind, hashed, attempt))
        .when(kind == "email", F.concat(local, F.lit("@example.org")))
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(kind == "phone", F.concat(F.regexp_extract("value", r"^(\+\d{1,3}(?!\d))?", 0), F.expr("substring(drawn, length(regexp_extract(value, '^(\\\\+\\\\d{1,3}(?!\\\\d))?', 0)) + 1)")))
        .when(kind == "card", _card(value))
        .otherwise(F.concat("drawn", F.substring(hashed, F.lit(33), F.lit(4 * attempt))))
    )
    return drawn.withColumn("surrogate", surrogate).drop("hashed", "drawn")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for every distinct (kind, value), none of them used twice and none equal to a real value.

    Where two values draw the same surrogate, the first keeps it and the others draw again.
    """
    waiting = entities = cut_lineage(entities)
    taken = None
    attempt = 0
    while True:
        drawn = draw_surrogates(waiting, key, attempt)
        firsts = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        real = entities.select("kind", F.col("value").alias("surrogate"))
        good = firsts.join(real, ["kind", "surrogate"], "left_anti")
        if taken is not None:
            good = good.join(taken, ["kind", "surrogate"], "left_anti")
        good = good.select("kind", "value", "surrogate")
        taken = cut_lineage(good if taken is None else taken.unionByName(good))
        waiting = cut_lineage(waiting.join(taken, ["kind", "value"], "left_anti"))
        if not waiting.take(1):
            return taken
        attempt += 1


def shared_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct (kind, value); a name without a known gender takes the one it has elsewhere.

    So a person keeps one name in all documents, whatever the title.
    """
    gendered = entities.where(F.col("kind").isin("female", "male")).groupBy("value").agg(F.min("kind").alias("gender"))
    known = F.when(F.col("kind") == "family", F.coalesce("gender", "kind")).otherwise(F.col("kind"))
    entities = cut_lineage(entities.join(gendered, "value", "left").select("kind", "value", known.alias("known")))
    surrogates = assign_surrogates(entities.select(F.col("known").alias("kind"), "value").distinct(), key)
    return entities.join(surrogates.withColumnRenamed("kind", "known"), ["known", "value"]).select("kind", "value", "surrogate")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """The documents with all entities in ``text`` replaced, and their number in n_replaced.

    Found are e-mail and IP addresses, card, bank account (IBAN), US social security and phone numbers, access keys and
    values named as passwords or tokens, and names after a title (Mrs, Herr, Dr ...) with all other mentions of them in the same text.  ``key`` keeps surrogates from being guessed; with the same key and
    corpus they stay the same.  Upper and lower case count as one entity.  Texts without entities, and null texts, stay
    as they are and are never shuffled.  Every row counts for itself, whether its doc_id is repeated or missing.  A column n_replaced that exists already is replaced.
    """
    docs = docs.drop("n_replaced")
    has = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    clean = docs.where(~has).withColumn("n_replaced", F.lit(0).cast("long"))
    names = F.sort_array(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(f"{_START}{NAME}"), F.lit(0)), F.lower)), asc=False)  # longer ones first
    dirty = docs.where(has).withColumns({"_row": F.monotonically_increasing_id(), "_names": names})  # doc_id may be null or repeated
    dirty = cut_lineage(dirty.withColumn("_pattern", entity_or_name(F.col("_names"))))
    all_of = lambda group: F.regexp_extract_all("text", F.col("_pattern"), F.lit(group))
    found = dirty.select("_row", "_names", F.posexplode(F.arrays_zip(all_of(0).alias("match"), all_of(1).alias("female"), all_of(2).alias("male"))).alias("place", "m"))
    match = F.col("m.match")
    kind = entity_kind(match, F.col("m.female"), F.col("m.male"), F.col("_names"))
    found = found.select("_row", "place", match.alias("match"), kind.alias("kind"), F.lower(match).alias("value"))
    # A mention without a title takes the gender that the name has elsewhere in the text.
    gendered = F.min(F.when(F.col("kind").isin("female", "male"), F.struct("place", "kind"))).over(Window.partitionBy("_row", "value"))
    found = found.withColumn("_known", gendered).withColumn("kind", F.when(F.col("kind") == "family", F.coalesce("_known.kind", "kind")).otherwise(F.col("kind"))).drop("_known")
    found = cut_lineage(found)
    surrogates = shared_surrogates(found.select("kind", "value").distinct(), key)
    shaped = F.when(F.col("kind").isin("female", "male", "family") & (F.col("match") != F.upper("match")), F.initcap("surrogate"))
    shaped = shaped.when((F.col("match") == F.upper("match")) & (F.col("match") != F.col("value")), F.upper("surrogate")).otherwise(F.col("surrogate"))
    placed = found.join(surrogates, ["kind", "value"]).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("place", shaped.alias("text")))).alias("_new"))
    pieces = F.split("text", F.col("_pattern"), -1)
    changed = F.array_join(F.flatten(F.zip_with(pieces, F.col("_new.text"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    dirty = dirty.join(placed, "_row").withColumn("text", changed).withColumn("n_replaced", F.size("_new").cast("long"))
    return clean.unionByName(dirty.select(*clean.columns))
