"""Columns matched by values, near-equal ids and learned names, each against a plain version."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from panelforge.plans import matching, naming


def test_columns_are_paired_by_values_whatever_their_names(spark):
    r = random.Random(1)
    names = ["assets", "debts", "gifts", "wages", "empty"]
    value = lambda c: None if c == "empty" or r.random() < 0.2 else float(r.randint(0, 4))
    old = {k: {c: value(c) for c in names} for k in range(300)}
    new = {k: {c: v if r.random() < 0.8 else value(c) for c, v in row.items()} for k, row in old.items() if k % 7}
    wrong = dict(zip(names, [*names[1:], names[0]]))
    table = lambda rows, called: spark.createDataFrame(
        [(k, *row.values()) for k, row in rows.items()], "id long, " + ", ".join(f"{called[c]} double" for c in names))
    found = {x.old_column: x for x in matching.match_columns(
        table(old, {c: c for c in names}), table(new, wrong).select("id", *sorted(names)), ["id"]).collect()}
    assert {c: x.new_column for c, x in found.items()} == {c: wrong[c] for c in names[:4]}
    for c, x in found.items():
        both = [(old[k][c], new[k][c]) for k in new if old[k][c] is not None and new[k][c] is not None]
        assert (x.n_both, x.n_agree) == (len(both), sum(a == b for a, b in both))
        assert x.agreement == x.n_agree / x.n_both


def test_assignment_equals_trying_all():
    random_ = np.random.default_rng(2)
    for rows, columns in itertools.product(range(1, 6), repeat=2):
        worth = random_.integers(0, 5, (rows, columns)) / 4
        pairs = matching.best_assignment(worth)
        assert len(pairs) == min(rows, columns) == len({i for i, _ in pairs}) == len({j for _, j in pairs})
        tall = worth if rows <= columns else worth.T
        best = max(sum(tall[i, j] for i, j in enumerate(p)) for p in itertools.permutations(range(tall.shape[1]), tall.shape[0]))
        assert sum(worth[i, j] for i, j in pairs) == best
    assert matching.best_assignment(np.zeros((0, 3))) == matching.best_assignment(np.zeros((3, 0))) == []


def test_near_misses_equal_comparing_all_ids(spark):
    r = random.Random(3)
    rows = [("".join(r.choice("012") for _ in range(5)), r.choice(["OAK", "ELM", "ASH", "", None])) for _ in range(400)]
    expected = Counter()
    for (a, n), (b, m) in itertools.combinations(sorted({x for x in rows if x[1]}), 2):
        if n == m and a != b:
            differ = [i for i in range(5) if a[i] != b[i]]
            if len(differ) == 1:
                expected[min(a, b), max(a, b), "digit"] += 1
            elif len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]:
                expected[min(a, b), max(a, b), "swap"] += 1
    found = matching.near_misses(spark.createDataFrame(rows, "id string, name string")).collect()
    assert {(x.a, x.b, x.kind): x.n_shared_names for x in found} == expected and len(found) == len(expected)


def test_learned_names_beat_plain_ones(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        found = naming.learn_abbreviations(spark, root).collect()
        assert sum(r.score for r in found) > 1.1 * sum(r.plain_score for r in found)
        assert all(set(r.drafted_name) <= set("abcdefghijklmnopqrstuvwxyz0123456789_") for r in found)
        one = {r.harmonized_name: r for r in found}["total_assets_eoy"]
        assert one.score == 1 and one.plain_score == 2 / 6


def test_rules_learn_what_several_words_become():
    rules = naming.NameRules([("cash_eoy", "Cash, end of year"), ("debt_eoy", "Debt, end of year"), ("debt_paid_cd", "Debt paid?"),
                              ("cash_paid_cd", "Cash paid?")])
    assert set(rules.draft("Stock, end of year").split("_")) == {"stock", "eoy"}
    assert set(rules.draft("Stock paid?").split("_")) == {"stock", "paid", "cd"}
    assert naming.NameRules([]).draft("Ab, c?") == "ab_c"


def test_rows_made_of_each_id_do_not_move(spark, capsys):
    # Ids and names are made up for the test.
    rows = [("123456789", "A"), ("123456780", "A"), ("213456789", "A"), ("123456789", "B"), ("213456789", "B"), ("5", "C")]
    found = matching.near_misses(spark.createDataFrame(rows, "id string, name string"))
    assert sorted(map(tuple, found.collect())) == [
        ("123456780", "123456789", "digit", 1), ("123456789", "213456789", "swap", 2)]
    capsys.readouterr()
    found.explain()
    above, below = capsys.readouterr().out.split("Generate explode(concat(", 1)
    # Seen from the top: the pairs' own exchange, the grouping by name, then the rows made of each id.
    assert "Exchange" not in above[above.rindex("collect_set(id"):] and "SortMergeJoin" in below
    assert "place" not in above
