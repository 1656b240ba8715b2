"""Contacts matched to customers although their texts have typing errors.

Two texts that are at most one typing error apart are equal after at most one character is left out
of each. So people are looked up by the hashes of these shortened texts, and only those who share
one are compared. E-mail addresses are looked up first. People with an address that too many others
have are looked up by their street address instead, and if that is common too, by their last name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import balanced_lookup
from lakeprep.plans.identity import GUEST_CUSTOMER_ID, email_key
from lakeprep.session import WorkTable

# From the most telling text to the least.
COMPARED = ("email", "direccion", "apellido")

# Comparisons for one shortened text, above which the next kind of text is used instead.
MOST_COMPARED = 10_000


def shortened(text: Column) -> Column:
    """Short hashes of a text and of what is left of it without any one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    return F.array_distinct(F.transform(F.array_append(without, text), lambda t: F.hash(t)))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether two texts are equal, or differ by one missing, extra or different character or by two
    neighbouring ones swapped."""
    edits = F.levenshtein(a, b, 2)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a))) == b,
    )
    return edits.between(0, 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def _people(df: DataFrame, guest_id: int) -> DataFrame:
    texts = F.struct(*[email_key(c).alias(c) for c in COMPARED])
    known = df.where(F.col("id") != guest_id).dropna(subset=["id", *COMPARED])
    return known.select("id", texts.alias("texts")).distinct()


def characters(text: Column) -> Column:
    """32 bits that tell which characters a text has. One typing error changes at most two of them."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), (F.ascii(c) % 32).cast("int"))
    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseOR(bit(c)))


def _alike(people: DataFrame) -> DataFrame:
    """Pairs of a contact's and a customer's texts that all agree, with the number that aren't equal.

    A person has dozens of shortened texts, so these carry only a hash of the person's texts and the
    characters of those not looked up; the texts themselves are joined to the few pairs that remain.
    """
    people = people.withColumn("person", F.xxhash64("texts"))
    left, found = people, []
    for field in COMPARED:
        others = [characters(F.col(f"texts.{c}")) for c in COMPARED if c != field]
        both = F.shiftleft(others[0], 32).bitwiseOR(others[1])
        known = left.select("person", "is_contact", F.col(f"texts.{field}").alias("text"), both.alias("others"))
        keyed = known.select("person", "is_contact", "others", F.explode(shortened(F.col("text"))).alias("key"))
        if field != COMPARED[-1]:
            met = keyed.groupBy("key").agg((F.count_if("is_contact") * F.count_if(~F.col("is_contact"))).alias("met"))
            common = WorkTable(met.where(F.col("met") > MOST_COMPARED).select(F.col("key").alias("common")), "contact-keys").df
            keyed = balanced_lookup(keyed, common, "key", "common")
            again = keyed.where("common IS NOT NULL").select("person", "is_contact").distinct()
            left = WorkTable(left.join(again, ["person", "is_contact"], "left_semi"), "contacts-left").df
            keyed = keyed.where("common IS NULL")
        contacts = keyed.where("is_contact").select("key", F.col("person").alias("contact"), F.col("others").alias("typed"))
        customers = keyed.where("NOT is_contact").select("key", F.col("person").alias("customer"), "others")
        # Spark takes the shortened texts for as few as the people and would broadcast them.
        near = contacts.hint("merge").join(customers, "key")
        changed = F.col("typed").bitwiseXOR(F.col("others"))
        few = [F.bit_count(half) <= 2 for half in (F.shiftrightunsigned(changed, 32), changed.bitwiseAND(F.lit(2**32 - 1)))]
        found.append(near.where(few[0] & few[1]).select("contact", "customer"))
    pairs = WorkTable(reduce(DataFrame.unionByName, found).distinct(), "contact-pairs").df
    typed = people.where("is_contact").select(F.col("person").alias("contact"), F.col("texts").alias("typed"))
    stored = people.where("NOT is_contact").select(F.col("person").alias("customer"), "texts")
    agree = [one_error_apart(F.col(f"typed.{c}"), F.col(f"texts.{c}")) for c in COMPARED]
    errors = sum((F.col(f"typed.{c}") != F.col(f"texts.{c}")).cast("long") for c in COMPARED)
    alike = pairs.join(typed, "contact").join(stored, "customer").where(reduce(Column.__and__, agree))
    return alike.select("typed", "texts", errors.alias("errores"))


def match_contacts(contacts: DataFrame, customers: DataFrame, guest_id: int = GUEST_CUSTOMER_ID) -> DataFrame:
    """One row per contact and customer whose e-mail, last name and street address all agree.

    Both tables have ``id``, ``email``, ``apellido`` and ``direccion``; upper case and outer spaces
    don't count, and texts agree if they are at most one typing error apart. ``errores`` is the number
    of texts that aren't equal, the fewest if an id has several rows. The guest account and rows with
    a NULL match nobody.

    Equal texts are compared once, however many ids have them.
    """
    contacts = WorkTable(_people(contacts, guest_id), "contacts").df
    customers = WorkTable(_people(customers, guest_id), "customers").df
    texts = [p.select("texts", F.lit(flag).alias("is_contact")).distinct() for p, flag in ((contacts, True), (customers, False))]
    alike = WorkTable(_alike(texts[0].unionByName(texts[1])), "contacts-alike").df
    return (
        alike.join(contacts.select(F.col("id").alias("id_contacto"), F.col("texts").alias("typed")), "typed")
        .join(customers.select(F.col("id").alias("id_cliente"), "texts"), "texts")
        .groupBy("id_contacto", "id_cliente")
        .agg(F.min("errores").alias("errores"))
    )
