"""Reports on account ownership and mismatches between the account mapping and actual activity."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwright import rules
from planwright.arguments import require
from planwright.functions.amounts import sum_or_zero
from planwright.operators.accounts import planning_managers, planning_pillars
from planwright.operators.components import connected_components
from planwright.operators.joins import lookup_join, anti_join
from planwright.operators.ordering import with_position
from planwright.sources import schemas
from planwright.sources.schemas import SLICE_KEY
from planwright.sources.warehouse import read_table


def rank_tabs(mapping: DataFrame) -> DataFrame:
    """Rank tabs in display order per manager and mapping type. Ties share a ``position``."""
    partition_keys = ["manager_uid", "mapping_type"]
    tabs = mapping.filter(
        F.isnotnull("manager_uid") & F.col("mapping_type").isin(*rules.MAPPING_TYPES)
    )
    ranked = with_position(
        tabs, partition_keys, "sort_index", F.shiftright("sort_index", 12)
    )
    return ranked.select(*partition_keys, "position", "account", "tab_name")


def manager_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every manager's accounts and tabs with their display position."""
    return rank_tabs(read_table(spark, data_dir, schemas.ACCOUNT_MAPPING))


def tabs_of_manager(
    spark: SparkSession,
    data_dir: str,
    manager: str,
    mapping_type: int = rules.PLANNING_MAPPING,
) -> DataFrame:
    """List one manager's accounts and tabs of one mapping type, in display order."""
    require(manager=manager, mapping_type=mapping_type)
    predicate = (F.col("manager_uid") == manager) & (
        F.col("mapping_type") == mapping_type
    )
    tabs = rank_tabs(
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING).filter(predicate)
    )
    return tabs.orderBy("position", "account", "tab_name")


def distinct_pillars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pillars that take part in planning."""
    return planning_pillars(read_table(spark, data_dir, schemas.ACCOUNT_MAPPING))


def find_unmapped_accounts(
    mapping: DataFrame,
    landing: DataFrame,
    actions: DataFrame,
    runs: DataFrame,
    submission: DataFrame,
) -> DataFrame:
    """Find accounts that are ``unmapped`` (active but unlisted) or ``idle`` (listed but inactive)."""
    sources = {
        "listed": planning_pillars(mapping),
        "landing_rows": landing.select("pillar"),
        "action_rows": actions.select("account"),
        "run_rows": runs.select("pillar"),
        "submitted_rows": submission.filter(F.col("is_submit") == 1).select("pillar"),
    }
    tagged = (
        df.toDF("account").withColumn("source", F.lit(i))
        for i, df in enumerate(sources.values())
    )
    counts = (
        F.count_if(F.col("source") == i).alias(name) for i, name in enumerate(sources)
    )
    activity_count = F.col("landing_rows") + F.col("action_rows") + F.col("run_rows")
    finding = F.when(F.col("listed") == 0, "unmapped").when(activity_count == 0, "idle")
    return (
        reduce(DataFrame.unionByName, tagged)
        .filter(F.isnotnull("account"))
        .groupBy("account")
        .agg(*counts)
        .select("account", finding.alias("finding"), *sources)
        .filter(F.isnotnull("finding"))
        .drop("listed")
    )


def unmapped_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active accounts missing from the pillar list, and listed pillars with no activity."""
    return find_unmapped_accounts(
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING),
        read_table(spark, data_dir, schemas.TARGET_LANDING),
        read_table(spark, data_dir, schemas.ACTION_LOG),
        read_table(spark, data_dir, schemas.RUN_LOG),
        read_table(spark, data_dir, schemas.SUBMISSION),
    )


def aggregate_portfolios(
    mapping: DataFrame, integrated: DataFrame, submission: DataFrame
) -> DataFrame:
    """Sum account GSV per manager and snapshot. Shared accounts count toward each manager."""
    slices = (
        integrated.dropna(subset=SLICE_KEY)
        .groupBy(*SLICE_KEY)
        .agg(F.sum("gsv").alias("gsv"))
    )
    submitted_gsv = F.when(F.col("is_submit") == 1, F.col("gsv"))
    return (
        slices.join(submission, SLICE_KEY, "left")
        .join(planning_managers(mapping).dropna(), "pillar")
        .groupBy("manager_uid", "snapshot_period")
        .agg(
            F.count("*").alias("accounts"),
            sum_or_zero("gsv").cast("decimal(35,6)").alias("gsv"),
            sum_or_zero(submitted_gsv).cast("decimal(35,6)").alias("submitted_gsv"),
        )
    )


def manager_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each manager's total planned and submitted GSV."""
    return aggregate_portfolios(
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING),
        read_table(spark, data_dir, schemas.TARGET_INTEGRATED),
        read_table(spark, data_dir, schemas.SUBMISSION),
    )


def audit_ownership(actions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Summarize milestone actions for user and account pairs with no mapping of any type."""
    join_keys = ["uid", "account"]
    action_stats = (
        actions.filter(F.col("action").isin(*rules.MILESTONES.values()))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("actions"),
            F.count_if(F.col("action") == rules.SUBMIT).alias("submits"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    ownership = mapping.select(F.col("manager_uid").alias("uid"), "account").distinct()
    return anti_join(action_stats, ownership, join_keys)


def actions_without_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploads, runs and submissions by users who are not mapped to the account."""
    return audit_ownership(
        read_table(spark, data_dir, schemas.ACTION_LOG),
        read_table(spark, data_dir, schemas.ACCOUNT_MAPPING),
    )


def group_linked_accounts(mapping: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared manager, named by their minimum account.

    Each manager's accounts are linked to the minimum one (the anchor) rather than pairwise, so
    the edge count is linear in the number of accounts instead of quadratic.
    """
    ownership = mapping.select("account", "manager_uid").dropna()
    anchors = ownership.groupBy("manager_uid").agg(F.min("account").alias("anchor"))
    edges = lookup_join(ownership, anchors, ["manager_uid"]).select("account", "anchor")
    roots = connected_components(edges).withColumnRenamed("node", "account")

    # Count each manager only at their anchor account to avoid double-counting within a group.
    mapped_accounts = mapping.select("account", F.lit(0).alias("managers")).dropna()
    accounts = (
        mapped_accounts.union(anchors.select("anchor", F.lit(1)))
        .groupBy("account")
        .agg(F.sum("managers").alias("managers"))
        .join(roots, "account", "left")
        .withColumn("group_name", F.coalesce("root", "account"))
    )
    group_sizes = accounts.groupBy("group_name").agg(
        F.count("*").alias("group_accounts"), F.sum("managers").alias("group_managers")
    )
    return lookup_join(
        accounts.select("account", "group_name"), group_sizes, ["group_name"]
    )


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share managers and must therefore be reassigned together."""
    return group_linked_accounts(read_table(spark, data_dir, schemas.ACCOUNT_MAPPING))
