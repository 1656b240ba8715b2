"""Contacts with typing errors against a comparison of everybody with everybody."""

from __future__ import annotations

import random

import pytest

from lakeprep.plans import contacts

SCHEMA = "id long, email string, apellido string, direccion string"


def apart(a: str, b: str) -> bool:
    """At most one typing error, found by making every possible one."""
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    other_shorter = {b[:i] + b[i + 1 :] for i in range(len(b))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    changed = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a == b or b in shorter or a in other_shorter or b in swaps or changed


def expected(typed, known):
    out = {}
    for i, *left in typed:
        for j, *right in known:
            if None in (i, j, *left, *right) or 1 in (i, j):
                continue
            pairs = [(a.strip(" ").lower(), b.strip(" ").lower()) for a, b in zip(left, right)]
            if all(apart(a, b) for a, b in pairs):
                out[i, j] = min(out.get((i, j), 3), sum(a != b for a, b in pairs))
    return out


def typo(rng: random.Random, text: str) -> str:
    i = rng.randrange(max(1, len(text)))
    return rng.choice([text, text[:i] + text[i + 1 :], text[:i] + "ñ" + text[i:], text[:i] + text[i + 1 : i + 2] + text[i : i + 1] + text[i + 2 :]])


@pytest.mark.parametrize("most_compared", [10_000, 20])
def test_matches_equal_all_pairs(spark, monkeypatch, most_compared):
    monkeypatch.setattr(contacts, "MOST_COMPARED", most_compared)
    # Made-up people: a third of them share one address, and many texts are only a character apart.
    rng = random.Random(5)
    mails = ["sin@correo.test"] * 4 + [f"{a}{b}@correo.test" for a in ("ana", "anna", "jose") for b in (1, 2, 12, 21)]
    known = [
        (i, rng.choice(mails), rng.choice(["Núñez", "Nuñez", "Sosa", "osa", ""]), rng.choice(["Mitre 1", "Mitre 12", "Mitre 21", "a", ""]))
        for i in range(120)
    ]
    known += [known[5], (5, "ana1@correo.test", "Sosa", "a"), (None, "a", "b", "c"), (500, None, "b", "c"), (501, "", "", "")]
    typed = [(i, *[None if t is None else f" {typo(rng, t).upper()} " for t in texts]) for i, *texts in known]
    got = contacts.match_contacts(spark.createDataFrame(typed, SCHEMA), spark.createDataFrame(known, SCHEMA)).collect()
    want = expected(typed, known)
    assert len(got) == len(want) > 200
    assert {(r.id_contacto, r.id_cliente): r.errores for r in got} == want


def test_nobody(spark):
    nobody = spark.createDataFrame([], SCHEMA)
    assert contacts.match_contacts(nobody, nobody).count() == 0


def test_people_are_looked_up_without_their_texts(spark, monkeypatch):
    looked_up, lookup = [], contacts.balanced_lookup
    monkeypatch.setattr(contacts, "balanced_lookup", lambda keyed, *rest: looked_up.append(keyed) or lookup(keyed, *rest))
    # Made-up people.
    people = spark.createDataFrame([(2, "ana@correo.test", "Sosa", "Mitre 1"), (3, "luz@correo.test", "Paz", "Alem 2")], SCHEMA)
    assert contacts.match_contacts(people, people).count() == 2
    # Each person has a row per shortened text, so these rows hold numbers only.
    assert looked_up and all(kind in ("int", "bigint", "boolean") for keyed in looked_up for _, kind in keyed.dtypes)
