"""Shared settings of the CRM customer and billing contract staging jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakehist.plans.ingest import LandedFeed
from lakehist.spec import TableSpec

# The moment at which delete times are judged due.
NOW = dt.datetime(2024, 7, 1)
# Loads up to this day form the stored contract history in the contract jobs.
CONTRACT_CUTOFF = dt.datetime(2024, 3, 31, 23, 59, 59, 999999)

CUSTOMER_VALUES = ["customer_code", "first_name", "last_name", "company", "city", "country", "phone_1", "phone_2",
                   "email", "website", "signup_date", "segment", "credit_limit"]
# Tracked columns of the customer feed, in table order.
CUSTOMER_TRACKED = ["customer_id", *CUSTOMER_VALUES, "loyalty_tier", "updated_at"]

CUSTOMER = TableSpec(source_schema="crm", source_table="customer_feed", sink_schema="staging",
                     sink_table="customer_history", keys=("customer_id",), change_col="updated_at",
                     delete_col="deleted_at")
CONTRACT_COLUMNS = ("branch_code", "contract_no", "customer_id", "product_code", "plan_name", "monthly_fee",
                    "currency", "status", "updated_at")
CONTRACT = TableSpec(source_schema="billing", source_table="contract_feed", sink_schema="staging",
                     sink_table="contract_history", keys=("branch_code", "contract_no"), change_col="updated_at",
                     columns=CONTRACT_COLUMNS)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the data folder, stored as <folder>/<name>.parquet."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    from lakehist.sources.tables import path_exists

    return path_exists(spark, f"{folder.rstrip('/')}/{name}.parquet")


def feed_as_history_columns(feed: DataFrame, history: DataFrame) -> DataFrame:
    """The feed restricted to the stored history's columns (the history predates new ones)."""
    return feed.select(*[c for c in history.columns if c in feed.columns])

# Columns of the raw customer table: the cleaned header names of the CRM extract.
RAW_COLUMNS = ["customer_id", "customer_code", "first_name", "last_name", "company_name", "city", "country",
               "phone_1", "phone_2", "e_mail", "signup_date", "web_site", "credit_limit", "notes_", "notes"]
# Their states in history; some files head the notes with a trailing space.
LANDED_CUSTOMER = LandedFeed(key="customer_id", columns=tuple(c for c in RAW_COLUMNS if c != "notes_"), entity="customer", same={"notes": "notes_"})
