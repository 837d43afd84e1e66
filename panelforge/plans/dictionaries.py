"""Renewed dictionaries of just those published partitions that lack a current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import profile as P
from panelforge.plans import quality
from panelforge.plans.current import harmonized_current, load_current
from panelforge.plans.legacy import LEGACY_MAX_YEAR, harmonized_legacy
from panelforge.plans.panel import COMBINED, project_shared, shared_targets
from panelforge.plans.quality import PARTITION
from panelforge.session import reusable, work_dir
from panelforge.sources.sinks import write_partitioned


def publish_histories(spark: SparkSession, root: str, dest: str) -> dict[str, DataFrame]:
    """Publish every history under ``dest``, partitioned by series and tax year; returns them as read back.

    These are both forms, the combined series after the legacy years, and the legacy series.
    """
    inp = load_current(spark, root)
    current = reusable(harmonized_current(inp).where(F.col("tax_year").isNotNull()))
    combined = project_shared(current, shared_targets(inp.crosswalk)).where(F.col("tax_year") > LEGACY_MAX_YEAR)
    trees = {"current": current.withColumn("series", F.col("form")),
             "combined": combined.withColumn("series", F.lit(COMBINED)), "legacy": harmonized_legacy(spark, root)}
    for name, rows in trees.items():
        write_partitioned(rows, f"{dest}/{name}", PARTITION)
    return {name: spark.read.schema(rows.schema).parquet(f"{dest}/{name}") for name, rows in trees.items()}


def selected_rows(published: DataFrame, selected: DataFrame) -> DataFrame:
    """The rows of the partitions that the small table ``selected`` (series, tax_year, status) names.

    The join prunes the scan: Spark reads the selection first and then only its folders.
    """
    named = selected.where(F.col("status").isin("missing", "stale")).select(*PARTITION)
    return published.join(named, list(PARTITION), "left_semi")


def renew_dictionaries(histories: dict[str, DataFrame], selected: DataFrame, dest: str) -> DataFrame:
    """Write the dictionaries of the ``selected`` partitions under ``dest`` and return their rows.

    Dictionaries of other partitions stay as they are.  The legacy series is a
    column of its rows, the others take theirs from the form.
    """
    found = None
    for name, published in histories.items():
        columns = [c for c in published.columns if c != "series" or name == "legacy"]
        one = P.table_dictionary(selected_rows(published, selected), PARTITION, columns)
        found = one if found is None else found.unionByName(one)
    found = reusable(found)
    (found.repartition(*PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION).option("header", "true").csv(dest))
    return found


def refresh_dictionaries(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Publish all histories, then describe again the partitions whose dictionary is missing or out of date.

    ``dest`` is a new folder under the checkpoint folder unless given.
    """
    dest = dest or work_dir(spark, "dictionaries")
    histories = publish_histories(spark, root, f"{dest}/published")
    selected = reusable(quality.dictionary_staleness(spark, root).withColumnRenamed("year", "tax_year"))
    return renew_dictionaries(histories, selected, f"{dest}/dictionaries").select(
        *PARTITION, "column_name", "n_rows", "n_non_blank", "n_distinct", "min_value", "max_value")
