"""Jobs that audit key constraints and repair referential integrity."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forumlake.functions.eras import FIVE_YEAR_ERAS
from forumlake.operators import integrity, repair
from forumlake.operators.erasure import find_dormant_users
from forumlake.operators.frames import union_with_label
from forumlake.plans.defaults import DORMANT_BEFORE, EXPIRED_ERA
from forumlake.sources.forum import CORE_TABLES, FOREIGN_KEYS, PARENT_POST_FOREIGN_KEY
from forumlake.sources.scratch import short_lived_scratch, stage
from forumlake.sources.store import Store
from forumlake.sources.tables import read_table, read_tables


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null values in three candidate keys: single-column, per-era, composite."""
    feed = read_table(spark, data_dir, "post_feed")
    era = FIVE_YEAR_ERAS.name_of("lastactivitydate")
    feed_with_era = feed.withColumn("era", era).dropna(subset="era")
    history = read_table(spark, data_dir, "posthistory")
    checks = {
        "feed_id": (feed, ["id"]),
        "feed_id_per_era": (feed_with_era, ["id", "era"]),
        "history_key": (history, ["id", "creationdate", "posthistorytypeid"]),
    }
    violations = {
        name: integrity.find_key_violations(df, key)
        for name, (df, key) in checks.items()
    }
    key_columns = ["id", "era", "creationdate", "posthistorytypeid"]
    return union_with_label(violations, "check_name").select(
        "check_name", *key_columns, "cnt"
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every foreign key value that has no matching parent row."""
    orphans = integrity.find_orphan_rows(
        read_tables(spark, data_dir, CORE_TABLES), FOREIGN_KEYS
    )
    return orphans.withColumnRenamed("parent_id", "missing_id")


def delete_blockers(
    spark: SparkSession,
    data_dir: str,
    *,
    dormant_before: datetime = DORMANT_BEFORE,
    era: str = EXPIRED_ERA,
) -> DataFrame:
    """List dormant users and expired posts that are still referenced, with counts per foreign key."""
    tables = read_tables(spark, data_dir, CORE_TABLES)
    candidates = {
        "users": find_dormant_users(tables["users"], dormant_before),
        "posts": tables["posts"].where(
            FIVE_YEAR_ERAS.named(era).holds("lastactivitydate")
        ),
    }
    candidate_ids = {name: stage(df.select("id")) for name, df in candidates.items()}
    return integrity.find_delete_blockers(tables, FOREIGN_KEYS, candidate_ids)


@short_lived_scratch()
def foreign_key_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recursively remove orphan rows, write the repaired tables, and list the removed rows."""
    keys = [*FOREIGN_KEYS, replace(PARENT_POST_FOREIGN_KEY, positive_only=True)]
    store = Store.open(spark, out_dir, "repaired")
    return repair.repair_tables(store, read_tables(spark, data_dir, CORE_TABLES), keys)
