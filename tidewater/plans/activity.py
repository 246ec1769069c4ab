"""Activity reports over the event, document and account tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import activity, audit
from tidewater.sources.tables import read_table


def trailing_active_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly active users for every day with events."""
    return activity.trailing_active_users(read_table(spark, data_dir, "user_events"))


def account_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per account id over the account table, the raw events and the event documents."""
    accounts = audit.current_users(read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "app_user_edits"))
    return activity.account_profiles(accounts, read_table(spark, data_dir, "user_events"), read_table(spark, data_dir, "event_docs"))
