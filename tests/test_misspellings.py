"""Linked names against a comparison of all pairs.  All names are made up."""

import datetime
import random
from collections import Counter, defaultdict

from obitus.operators import misspellings
from obitus.operators.misspellings import link_misspelled

SCHEMA = "full_name string, sex int, birth_date date, death_date date"
DAY = datetime.date(2000, 1, 1)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def expected(rows, changes):
    counts, groups = Counter(rows), defaultdict(list)
    for row in counts:
        groups[row[1:]].append(row[0])
    found = set()
    for same, names in groups.items():
        left = set(names)
        while left:
            death, front = set(), {left.pop()}
            while front:
                death |= front
                front = {b for b in left if None not in same and any(distance(a, b) <= changes for a in front)}
                left -= front
            settled = min(death, key=lambda name: (-counts[name, *same], name))
            found |= {(name, *same, settled, len(death), counts[name, *same]) for name in death}
    return found


def test_links_match_all_pairs(spark):
    draw = random.Random(4)
    for changes in (1, 2):
        rows = []
        for _ in range(300):
            name = "".join(draw.choices("abé*", k=draw.randint(0, 9)))
            dates = draw.choice([(1, DAY, DAY), (2, DAY, DAY), (None, DAY, DAY), (1, None, DAY), (1, DAY, None)])
            rows += [(name, *dates)] * draw.randint(1, 2)
        got = [tuple(r) for r in link_misspelled(spark.createDataFrame(rows, SCHEMA), changes).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, changes)


def test_a_chain_is_one_death(spark):
    names = ["DURAND*JEAN MARIE/"[k:] for k in range(7)] + ["OTHER*NAME/"]
    rows = link_misspelled(spark.createDataFrame([(n, 1, DAY, DAY) for n in [*names, names[6]]], SCHEMA)).collect()
    assert {r.full_name: (r.settled_name, r.spellings) for r in rows} == {
        **{n: (names[6], 7) for n in names[:7]}, "OTHER*NAME/": ("OTHER*NAME/", 1)
    }


def test_no_records(spark):
    assert link_misspelled(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_and_large_groups_give_the_same_links(spark):
    draw = random.Random(5)
    rows = [("".join(draw.choices("abé*", k=draw.randint(0, 9))), 1, DAY, DAY + datetime.timedelta(draw.choice([0, 1, 1, 1]))) for _ in range(150)]
    records = spark.createDataFrame(rows, SCHEMA)
    for compared in (0, 60, 1000):
        assert {tuple(r) for r in link_misspelled(records, 2, compared).collect()} == expected(rows, 2)


def test_only_names_of_large_groups_are_cut_into_pieces(spark, monkeypatch):
    cut, pieces = [], misspellings._sharing_pieces
    monkeypatch.setattr(misspellings, "_sharing_pieces", lambda names, changes: cut.append(names) or pieces(names, changes))
    rows = [(f"{who}*{day}/", 1, DAY, DAY + datetime.timedelta(day)) for day in range(5) for who in ("DURAND", "MOREL", "PETIT")[day > 0:]]
    link_misspelled(spark.createDataFrame(rows, SCHEMA), 2, 2)
    assert sorted(r.full_name for r in cut[0].collect()) == ["DURAND*0/", "MOREL*0/", "PETIT*0/"]
