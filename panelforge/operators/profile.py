"""Column profiling of wide tables, per partition and column.

A wide table is turned into long form: one entry per (row, column) with
the value in one of three typed slots (number, text, boolean).  Every
statistic is then a single grouped aggregate on (partition..., column),
combined map-side; distinct counts group on a value key first, so no
``Expand`` with one branch per column is needed however wide the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType,
                 T.FloatType, T.DecimalType)
MAX_PACKED_FLAGS = 30


def type_name(dt: T.DataType) -> str:
    """Short type name of a column: boolean, integer, double or string."""
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return "integer"
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    return "string"


def long_values(df: DataFrame, group: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """(group..., column_name, data_type, num, txt, boo, present) per row and column.

    ``present`` is true for non-blank values (non-null, and not '' for text).
    """
    columns = list(columns) if columns is not None else list(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for c in columns:
        dt = types[c]
        kind = type_name(dt)
        col = F.col(f"`{c}`")
        num = col.cast("double") if kind in ("integer", "double") else F.lit(None).cast("double")
        txt = col.cast("string") if kind == "string" else F.lit(None).cast("string")
        boo = col if kind == "boolean" else F.lit(None).cast("boolean")
        present = (col.isNotNull() & (col != "")) if kind == "string" else col.isNotNull()
        items.append(F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type"),
                              num.alias("num"), txt.alias("txt"), boo.alias("boo"),
                              present.alias("present")))
    return df.select(*group, F.inline(F.array(*items)))


def value_key(present: Column | None = None) -> Column:
    """One text key per non-blank value (-0.0 and 0.0 are one value)."""
    key = F.coalesce((F.col("num") + F.lit(0.0)).cast("string"), F.col("txt"),
                     F.col("boo").cast("string"))
    return F.when(F.col("present") if present is None else present, key)


def completeness(long_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """n_rows and non-blank count per (group..., column_name)."""
    return long_df.groupBy(*group, "column_name", "data_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("present")).alias("n_non_blank"),
    )


def profile(df: DataFrame, group: Sequence[str], columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Completeness plus numeric, text and boolean statistics per (group..., column).

    Texts and flags are counted in the wide table.  Numbers and different texts
    become one row per value, which holds the position of its column in place of
    its name.
    """
    kinds = {c: type_name(df.schema[c].dataType) for c in columns}
    types = {"n_null": "long", "n_empty": "long", "min_len": "int", "max_len": "int", "mean_len": "double",
             "n_true": "long", "n_false": "long"}

    def counts(at: int, c: str) -> Column:
        col = F.col(f"`{c}`")
        found = {"n_null": F.count_if(col.isNull()), "n_empty": F.lit(0)}
        if kinds[c] == "string":
            txt = col.cast("string")
            length = F.when(txt != "", F.length(txt))
            found |= {"n_empty": F.count_if(txt == ""), "min_len": F.min(length), "max_len": F.max(length),
                      "mean_len": F.bround(F.avg(length), 1)}
        elif kinds[c] == "boolean":
            found |= {"n_true": F.count_if(col), "n_false": F.count_if(~col)}
        return F.struct(F.lit(at).alias("_at"), *[found.get(n, F.lit(None)).cast(t).alias(n) for n, t in types.items()])

    def values(text: bool) -> DataFrame:
        cells = [F.struct(F.lit(i).alias("_at"), F.col(f"`{c}`").cast("string" if text else "double").alias("_value"))
                 for i, c in enumerate(columns) if kinds[c] != "boolean" and (kinds[c] == "string") == text]
        none = F.array().cast(f"array<struct<_at:int,_value:{'string' if text else 'double'}>>")
        return df.select(*group, F.inline(F.array(*cells) if cells else none)).where(F.col("_value").isNotNull())

    key = [*group, "_at"]
    rows = df.groupBy(*group).agg(F.count("*").alias("n_rows"), F.array(*[
        counts(i, c) for i, c in enumerate(columns)]).alias("_cells")).select(*group, "n_rows", F.inline("_cells"))
    num = F.col("_value")
    numbers = values(False).groupBy(*key).agg(
        F.min(num).alias("min"), F.max(num).alias("max"), F.avg(num).alias("mean"), F.stddev_samp(num).alias("sd"),
        F.count_if(num == 0).alias("n_zero"), F.count_if(num < 0).alias("n_negative"))
    distinct = values(True).where(F.col("_value") != "").distinct().groupBy(*key).agg(F.count("*").alias("n_distinct"))
    quartiles = exact_quantiles(values(False), key, "_value", (0.25, 0.5, 0.75), ["q1", "median", "q3"], accuracy).drop("n")
    # A few rows per group and column; grouping them also matches groups that are null.
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (rows, numbers, distinct, quartiles))
    g = parts.groupBy(*key).agg(*[F.max(c).alias(c) for c in parts.columns if c not in key])
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(k).alias("type")) for c, k in kinds.items()])[F.col("_at")]
    filled = F.col("n_rows") - F.col("n_null") - F.col("n_empty")

    def counted(name: str) -> Column:
        # Columns without any value have no rows to count.
        return F.when(F.col("data_type").isin("integer", "double"), F.coalesce(name, F.lit(0))).alias(name)

    return g.withColumns({"column_name": named["name"], "data_type": named["type"], "n_non_blank": filled}).select(
        *group, "column_name", "data_type", "n_rows", "n_non_blank", "n_null", "n_empty",
        F.bround(F.col("n_non_blank") * 100.0 / F.col("n_rows"), 2).alias("pct_complete"),
        "min", "max", "mean", "median", "sd", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), counted("n_zero"), counted("n_negative"),
        F.when(F.col("data_type") == "string", F.coalesce("n_distinct", F.lit(0))).alias("n_distinct"),
        "min_len", "max_len", "mean_len", "n_true", "n_false")


def dictionary(long_df: DataFrame, group: Sequence[str], approx_rsd: float | None = None) -> DataFrame:
    """Per (group..., column): type, rows, non-blank, null share, distinct, numeric range."""
    column = [*group, "column_name", "data_type"]
    if approx_rsd is None:
        # Each different value becomes one row first, in its own type: text made of numbers is slow and large.
        present = F.col("num").isNotNull() | F.col("txt").isNotNull() | F.col("boo").isNotNull()
        values = long_df.groupBy(*column, (F.col("num") + 0.0).alias("num"), F.when(F.col("present"), F.col("txt")).alias("txt"),
                                 "boo").agg(F.count("*").alias("_n"))
        counts = [F.sum("_n").alias("n_rows"), F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).alias("n_non_blank"),
                  F.count_if(present).alias("n_distinct")]
    else:
        values = long_df
        counts = [F.count("*").alias("n_rows"), F.count_if("present").alias("n_non_blank"),
                  F.approx_count_distinct(value_key(), approx_rsd).alias("n_distinct")]
    g = values.groupBy(*column).agg(*counts, F.min("num").alias("min_value"), F.max("num").alias("max_value"))
    return g.select(
        *group, "column_name", "data_type", "n_rows", "n_non_blank",
        _null_share(), "n_distinct", "min_value", "max_value",
    )


def table_dictionary(df: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The exact ``dictionary`` of ``columns``, straight from the wide table.

    Every different value becomes one row first.  Such a row holds its column's
    position and a number or a text, no names, because nearly all time and memory
    goes into telling these rows apart.  Blank values get no row, and all flags of
    a row are one number together, which also counts the rows.
    """
    kinds = {c: type_name(df.schema[c].dataType) for c in columns}
    # A double holds a digit of base three for each of this many flags; any more are plain numbers.
    flags = [i for i, k in enumerate(kinds.values()) if k == "boolean"][:MAX_PACKED_FLAGS]

    def cell(at: int, num: Column | None = None, txt: Column | None = None) -> Column:
        return F.struct(F.lit(at).alias("_at"), (F.lit(None) if num is None else num).cast("double").alias("_num"),
                        (F.lit(None) if txt is None else txt).cast("string").alias("_txt"))

    code = F.lit(0.0)
    for k, i in enumerate(flags):
        flag = F.col(f"`{columns[i]}`")
        code = code + F.when(flag, F.lit(2.0 * 3 ** k)).when(~flag, F.lit(1.0 * 3 ** k)).otherwise(F.lit(0.0))
    cells = [cell(-1, code)]
    for i, (c, kind) in enumerate(kinds.items()):
        col = F.col(f"`{c}`")
        if kind == "string":
            cells.append(cell(i, txt=F.when(col.cast("string") != "", col.cast("string"))))
        elif i not in flags:
            cells.append(cell(i, col.cast("double") + 0.0))
    values = df.select(*group, F.inline(F.array(*cells))).where(
        F.col("_num").isNotNull() | F.col("_txt").isNotNull()).groupBy(*group, "_at", "_num", "_txt").agg(F.count("*").alias("_n"))
    found = values.groupBy(*group, "_at", F.when(F.col("_at") < 0, F.col("_num")).alias("_code")).agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_distinct"), F.min("_num").alias("_min"), F.max("_num").alias("_max"))

    # From here on there are only a few rows per group and column.
    none = F.lit(0).cast("long")

    def part(at: Column, rows: Column, filled: Column, distinct: Column, low: Column, high: Column) -> Column:
        return F.struct(at.alias("_at"), rows.alias("_rows"), filled.alias("_filled"), distinct.alias("_distinct"),
                        low.cast("double").alias("_min"), high.cast("double").alias("_max"))

    def of_rows(i: int) -> Column:
        if i not in flags:
            return part(F.lit(i), F.col("_n"), none, none, F.lit(None), F.lit(None))
        digit = F.floor(F.col("_code") / 3 ** flags.index(i)) % 3
        value = F.when(digit > 0, digit - 1)
        return part(F.lit(i), F.col("_n"), F.when(digit > 0, F.col("_n")).otherwise(none), none, value, value)

    parts = found.select(*group, F.inline(F.when(F.col("_at") < 0, F.array(*map(of_rows, range(len(columns))))).otherwise(
        F.array(part(F.col("_at"), none, F.col("_n"), F.col("_distinct"), F.col("_min"), F.col("_max"))))))
    g = parts.groupBy(*group, "_at").agg(
        F.sum("_rows").alias("n_rows"), F.sum("_filled").alias("n_non_blank"), F.sum("_distinct").alias("_distinct"),
        F.min("_min").alias("_min"), F.max("_max").alias("_max"))
    named = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(k).alias("type")) for c, k in kinds.items()])[F.col("_at")]
    number = F.col("data_type") != "boolean"
    # A flag has as many different values as its range tells.
    distinct = F.when(number, F.col("_distinct")).otherwise(
        F.coalesce((F.col("_max") - F.col("_min") + 1).cast("long"), none))
    return g.withColumns({"column_name": named["name"], "data_type": named["type"]}).select(
        *group, "column_name", "data_type", "n_rows", "n_non_blank", _null_share(), distinct.alias("n_distinct"),
        F.when(number, F.col("_min")).alias("min_value"), F.when(number, F.col("_max")).alias("max_value"))


def _null_share() -> Column:
    return F.bround((F.col("n_rows") - F.col("n_non_blank")) * 100.0 / F.col("n_rows"), 2).alias("null_pct")


def date_stats(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Per group: earliest and latest date, days between them, and the count of valid dates.

    Text is read as ISO dates; text that is not a date counts as invalid.
    """
    d = F.col(column) if isinstance(df.schema[column].dataType, T.DateType) \
        else F.col(column).try_cast("date")
    return df.groupBy(*group).agg(
        F.min(d).alias("min_date"), F.max(d).alias("max_date"),
        F.datediff(F.max(d), F.min(d)).alias("range_days"),
        F.count(d).alias("n_valid"))


def top_values(df: DataFrame, group: Sequence[str], column: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-blank values of ``column`` per group.

    Columns: the group, ``rank`` from 1, the value, its count ``n``,
    ``share_pct`` = 100 * n / non-blank values of the group (half-even, 2
    places) and ``n_distinct``, the group's distinct values.  Equal counts put the smaller value first.  Counts are grouped
    (combined map-side) before the per-group window, which then sees one
    row per distinct value.
    """
    c = F.col(column)
    present = c.isNotNull()
    if isinstance(df.schema[column].dataType, T.StringType):
        present = present & (c != "")
    counts = df.where(present).groupBy(*group, column).agg(F.count(F.lit(1)).alias("n"))
    by_group = Window.partitionBy(*group)
    ranked = counts.select(
        "*", F.sum("n").over(by_group).alias("_total"), F.count("*").over(by_group).alias("n_distinct"),
        F.row_number().over(by_group.orderBy(F.desc("n"), F.asc(column))).alias("rank"))
    top = ranked.where(F.col("rank") <= k)
    share = F.bround(F.col("n") * 100.0 / F.col("_total"), 2)
    return top.select(*group, "rank", column, "n", share.alias("share_pct"), "n_distinct")
