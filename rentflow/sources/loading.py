"""Loading raw rental tables: declared schemas, key validation and quarantine.

A row is bad when a key column is NULL or when its key occurs on more than one
row (then every row with that key is bad, since none can be trusted over the
others).  Good rows are written unchanged, dangling references included; bad
rows go to a quarantine table per source with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.sources.schemas import KEYS, RENTAL_TABLES
from rentflow.sources.sinks import finish_run, new_run
from rentflow.sources.tables import read_table, table_path

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


def flag_bad_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``quarantine_reason``: NULL key, repeated key, or NULL for a good row.

    Repeated keys are found by counting per key (a partial aggregation, so one hot
    key costs no more than any other) and joined back only for the keys seen twice.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    repeated = (
        df.where(~null_key).groupBy(*keys).count().where(F.col("count") > 1)
        .select(*keys, F.lit(True).alias("_repeated"))
    ).checkpoint()
    joined = df.join(repeated, on=list(keys), how="left").select(*df.columns, "_repeated")
    reason = F.when(null_key, F.lit(NULL_KEY)).when(F.col("_repeated"), F.lit(REPEATED_KEY))
    return joined.withColumn("quarantine_reason", reason).drop("_repeated")


def load_rental_tables(spark: SparkSession, source: str, out: str) -> tuple[str, DataFrame]:
    """Validate the ten rental tables under ``source`` and write them to a new run folder of ``out``.

    Clean tables go to ``<run>/<table>.parquet`` (a folder the other jobs can read as
    their data path) and bad rows to ``<run>/quarantine/<table>.parquet``.  Returns the
    run folder and one row per table: rows read, kept and quarantined.
    """
    run = new_run(out)
    counts = []
    for name in RENTAL_TABLES:
        raw = read_table(spark, source, name)
        flagged = flag_bad_keys(raw, KEYS[name])
        kept_path = table_path(run, name)
        bad_path = table_path(f"{run}/quarantine", name)
        flagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason") \
            .write.mode("errorifexists").parquet(kept_path)
        flagged.where(F.col("quarantine_reason").isNotNull()) \
            .write.mode("errorifexists").parquet(bad_path)
        found = None
        for part, rows in (("rows_read", raw), ("rows_kept", spark.read.parquet(kept_path)),
                           ("rows_quarantined", spark.read.parquet(bad_path))):
            one = rows.select(F.lit(part).alias("part"))
            found = one if found is None else found.unionByName(one)
        counts.append(found.agg(F.lit(name).alias("table_name"), *[
            F.count_if(F.col("part") == part).cast("long").alias(part)
            for part in ("rows_read", "rows_kept", "rows_quarantined")]))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    finish_run(spark, run)
    return run, result


def _key_check_sql(name: str, keys: tuple[str, ...]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, "
            f"CAST(COUNT(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_kept, "
            f"CAST(COUNT(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined "
            f"FROM (SELECT ({null_key} OR COUNT(*) OVER (PARTITION BY {', '.join(keys)}) > 1) AS bad FROM {name})")


# Reference SQL for DuckDB: rows read, kept and quarantined per table by the key rules.
LOAD_COUNTS_SQL = "\nUNION ALL\n".join(_key_check_sql(name, KEYS[name]) for name in RENTAL_TABLES)
