"""Short column names learned from the descriptions of named columns.

Words of a description (``?`` counts as one) are aligned with the parts of the
column's name by expectation maximisation: what each word tends to become,
together with others or alone, and what is left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.sources.crosswalk import MAX_CROSSWALK_ROWS
from panelforge.sources.tables import read_table

ROUNDS = 8
# A part enters the name if the description's words make this many of it together.
ENOUGH = 0.5
# Words of this many letters and more are kept or left out alike.
LONG_WORD = 5


def words_of(description: str) -> list[str]:
    return list(dict.fromkeys(re.findall(r"[a-z0-9]+|\?", description.lower())))


def parts_of(name: str) -> list[str]:
    return list(dict.fromkeys(re.findall("[a-z0-9]+", name.lower())))


class NameRules:
    """What words become in names, learned from (name, description) pairs."""

    def __init__(self, pairs: Iterable[tuple[str, str]]):
        known = [(words_of(d), parts_of(n)) for n, d in pairs]
        self.texts = Counter(w for words, _ in known for w in words)
        # A part is more likely to come from a word that equals it or begins alike.
        weight = {(w, p): 1.0 if w == p else 0.3 if w[0] == p[0] else 0.05
                  for words, parts in known for w in words for p in parts}
        self.made: dict[str, dict[str, float]] = {}
        for _ in range(ROUNDS):
            made: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
            for words, parts in known:
                for p in parts if words else ():
                    total = sum(weight[w, p] for w in words)
                    for w in words:
                        made[w][p] += weight[w, p] / total
            weight = {(w, p): n / (self.texts[w] + 1) for w, found in made.items() for p, n in found.items()}
            self.made = {w: dict(found) for w, found in made.items()}
        seen, kept = Counter(), Counter()
        for words, parts in known:
            for w in words:
                seen[min(len(w), LONG_WORD)] += 1
                kept[min(len(w), LONG_WORD)] += w in parts
        self.kept = {n: kept[n] / seen[n] for n in seen}

    def draft(self, description: str) -> str:
        """A name for a new description; words never seen are kept as often as others of their length."""
        amounts: dict[str, float] = defaultdict(float)
        for w in words_of(description):
            found = dict(self.made.get(w, {}))
            if w.isalnum():
                found[w] = found.get(w, 0) + self.kept.get(min(len(w), LONG_WORD), 1.0)
            for part, n in found.items():
                amounts[part] += n / (self.texts[w] + 1)
        chosen = [p for p, n in amounts.items() if n >= ENOUGH]
        return "_".join(chosen) or plain_name(description)


def plain_name(description: str) -> str:
    """The description in lower case, its words joined by ``_``."""
    return "_".join(re.findall("[a-z0-9]+", description.lower()))


def name_overlap(a: Column, b: Column) -> Column:
    """Parts that two names share, as a share of all their parts; 0 without any."""
    parts = [F.array_remove(F.split(c, "_"), "") for c in (a, b)]
    every = F.size(F.array_union(*parts))
    return F.when(every > 0, F.size(F.array_intersect(*parts)) / every).otherwise(0.0)


def held_out_drafts(names: DataFrame) -> DataFrame:
    """Each (harmonized_name, description) with the name drafted by rules learned from all the others.

    ``names`` is a crosswalk's list of names: a schema, with a hard size bound.
    """
    known = [tuple(r) for r in names.select("harmonized_name", "description").limit(MAX_CROSSWALK_ROWS + 1).collect()]
    if len(known) > MAX_CROSSWALK_ROWS:
        raise ValueError(f"more than {MAX_CROSSWALK_ROWS} names")
    shared = names.sparkSession.sparkContext.broadcast(known)

    def draft(name: str, description: str) -> str:
        return NameRules(pair for pair in shared.value if pair[0] != name).draft(description)

    drafted, plain = F.udf(draft, "string", useArrow=True), F.udf(plain_name, "string", useArrow=True)
    return names.select("harmonized_name", "description", drafted("harmonized_name", "description").alias("drafted_name"),
                        plain("description").alias("_plain")).select(
        "harmonized_name", "description", "drafted_name",
        name_overlap(F.col("drafted_name"), F.col("harmonized_name")).alias("score"),
        name_overlap(F.col("_plain"), F.col("harmonized_name")).alias("plain_score"))


def learn_abbreviations(spark: SparkSession, root: str) -> DataFrame:
    """How well names can be drafted from descriptions: every known name against one drafted without it."""
    names = read_table(spark, root, "var_map").where(F.trim("harmonized_name") != "")
    return held_out_drafts(names.groupBy("harmonized_name").agg(F.min("description").alias("description")))
