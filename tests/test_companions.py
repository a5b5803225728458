"""Pairs of phones and of names against brute force over made-up rows."""

import itertools
import random

import pytest

from placecast.operators import companions, spelling


def test_phones_together_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for device in [*range(7), None]:
        for _ in range(120):
            second = rng.randint(0, 3 * 3600)
            text = f"2026-01-01 {second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}.5Z" if rng.random() > 0.05 else "null"
            rows.append((device, 51.75 + rng.randint(-4, 4) * 0.0003, -0.0001 + rng.randint(-4, 4) * 0.0003, text))
    rows += rows[:50]
    fixes = spark.createDataFrame(rows, "device_id long, fix_lat double, fix_lon double, timestamp string")
    at = {}
    for d, lat, lon, t in rows:
        if d is not None and t != "null":
            at.setdefault((d, t[:16]), set()).add((lat, lon))
    want = {}
    for a, b in itertools.combinations(range(7), 2):
        shared = {m for d, m in at if d == a} & {m for d, m in at if d == b}
        close = lambda p, q: (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= 0.0005**2
        together = sum(any(close(p, q) for p in at[a, m] for q in at[b, m]) for m in shared)
        if together:
            want[a, b] = (len(shared), together, together / len(shared))
    got = {(r.device_a, r.device_b): (r.minutes_shared, r.minutes_together, r.share) for r in companions.travel_together(fixes).collect()}
    assert got == want and len(got) > 10
    assert companions.travel_together(fixes.where("false")).isEmpty()


def letter_groups(name):
    padded = f" {spelling.plain_form(name)} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_name_variants_equal_brute_force(spark, threshold):
    rng = random.Random(9)
    names = {"", " ", "　", "a", "A", "Café", "Cafe", "ＣＡＦＥ", "Café", "x" * 300, "x" * 299, "Zoo\xa0 Bar", "zoo bar", "𝒵oo", "ß", "SS"}
    base = ["Lumen Express", "Corner Bakery", "Green Garden Restaurant", "Old Town Pub"]
    for _ in range(150):
        name = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            name[rng.randrange(len(name))] = rng.choice("aeé X")
        names.add("".join(name))
    want = set()
    for a, b in itertools.combinations(sorted(names, key=str.encode), 2):
        one, other = letter_groups(a), letter_groups(b)
        similarity = 1.0 if spelling.plain_form(a) == spelling.plain_form(b) else len(one & other) / len(one | other)
        if similarity >= threshold:
            want.add((a, b, similarity))
    frame = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = [tuple(r) for r in spelling.name_variants(frame, threshold).collect()]
    assert len(got) == len(want) and set(got) == want


def test_long_names_of_the_same_words_are_told_apart_before_pairs_are_stored(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(4, 8))) for _ in range(40)]
    names = [" ".join(rng.choice(words) for _ in range(25)) for _ in range(300)]
    frame = spark.createDataFrame([(n,) for name in names for n in (name, f"{name} x")], "plain string")
    assert spelling.candidates(spelling.letter_groups(frame), 0.8).count() < 2 * len(names)
    assert spelling.name_variants(frame.withColumnRenamed("plain", "name")).count() >= len(names)
