"""Spells of filers against going through their years one by one."""

from __future__ import annotations

import random
from collections import defaultdict

from panelforge.plans import legacy


def test_spells_equal_a_plain_walk_through_the_years(spark, odd_root):
    r = random.Random(4)
    rows = [(f"e{r.randint(1, 25)}", r.choice([1999, 2000, 2001, 2003, 2004]), f"f{r.randint(1, 3)}", n,
             r.choice(["OAK", "ELM", "", None]), r.choice(["TX", None]), r.choice(["A10", "B20", None])) for n in range(300)]
    rows += rows[:40]
    table = spark.createDataFrame(
        rows, "ein string, year int, source_file string, line_no long, name string, state string, activity_code string")
    years = defaultdict(lambda: [None] * 3)
    for ein, year, _, _, *values in sorted(set(rows), key=lambda x: x[:4]):
        years[ein, year] = [new or old for new, old in zip(values, years[ein, year])]
    expected, last = [], {}
    for (ein, year), values in sorted(years.items()):
        values = [new or old for new, old in zip(values, last.get(ein, [None] * 3))]
        if last.get(ein) != values:
            if ein in last:
                expected[-1][2] = year - 1
            expected.append([ein, year, None, *values])
        last[ein] = values
    assert sorted(map(list, legacy.spells_of(table).collect()), key=lambda x: x[:2]) == expected
    stored = legacy.filer_register(spark, odd_root)
    assert stored.columns == ["ein", "valid_from", "valid_to", "name", "state", "activity_code"]
    assert stored.where("valid_to < valid_from or name = '' or state <> upper(state)").isEmpty() and not stored.isEmpty()
