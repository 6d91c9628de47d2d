"""Identity resolution: group customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.labels import normalize_text
from starkiln.operators.graph import connected_components
from starkiln.operators.joins import lookup_join
from starkiln.sources.inputs import read_input

# Emails in this reserved domain are placeholders shared by unrelated customers.
_PLACEHOLDER_EMAIL_SUFFIX = ".invalid"


def group_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared email address, across all revisions.

    Returns each account with its group's lowest customer ID and size. Accounts are linked only to
    the lowest ID for each email, so an email with n accounts produces n edges, not n squared.
    """
    email = F.col("email")
    account_emails = (
        customers.select("customer_id", normalize_text("customer_email").alias("email"))
        .filter(email.contains("@") & ~email.endswith(_PLACEHOLDER_EMAIL_SUFFIX))
        .distinct()
    )
    shared_emails = (
        account_emails.groupBy("email")
        .agg(F.min("customer_id").alias("target"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup_join(
        account_emails, shared_emails, "email", "inner"
    ).withColumnRenamed("customer_id", "source")
    members = connected_components(edges).toDF("customer_id", "group_id")

    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.withColumn("customer_id", F.col("group_id"))
    grouped_accounts = lookup_join(members, group_sizes, "group_id").unionByName(roots)
    return (
        customers.select("customer_id")
        .distinct()
        .join(grouped_accounts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by email address so that each person can be counted once."""
    return group_accounts(read_input(spark, data_dir, "food_customers"))
