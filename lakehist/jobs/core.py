"""Jobs behind the staging layer: customer dimension and value over time, reports, and erasure of personal data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehist.functions.columns import ts_lit
from lakehist.jobs.common import CUSTOMER_VALUES, LANDED_CUSTOMER, NOW, RAW_COLUMNS, table
from lakehist.operators.dimension import dimension_versions, tidy_text
from lakehist.operators.timeline import customer_value
from lakehist.plans import erasure
from lakehist.plans.layers import Layers, refresh
from lakehist.sources import tables

# The customer table's placeholder for an unknown date.
NO_DATE = "0001-01-01"
# The first refresh of all layers sees the files landed before this day.
SECOND_RUN = dt.datetime(2024, 4, 1)
PERSONAL = ["first_name", "last_name", "phone_1", "phone_2", "email"]


def clean_customer() -> dict[str, Column]:
    """Each column of the customer dimension as an expression over the feed."""
    own = {"email": F.lower(tidy_text(F.col("email"))), "segment": F.upper(tidy_text(F.col("segment"))),
           "signup_date": F.nullif("signup_date", F.lit(NO_DATE).cast("date")), "credit_limit": F.col("credit_limit")}
    cleaned = {c: own.get(c, tidy_text(F.col(c))) for c in CUSTOMER_VALUES}
    return cleaned | {"loyalty_tier": F.upper(tidy_text(F.col("loyalty_tier"))),
                      "is_deleted": F.coalesce(F.col("deleted_at") <= ts_lit(NOW), F.lit(False))}


def core_customer_dimension(spark: SparkSession, folder: str, name: str = "core.customer_dimension") -> DataFrame:
    """Cleaned customer versions, written as the table ``name`` in place of the old one; deleted customers stay."""
    sink = tables.run_folder(spark, "core_customer_dimension") + "/core/customer_dimension"
    versions = dimension_versions(table(spark, folder, "customer_feed"), ["customer_id"], "updated_at", clean_customer(), tie="is_deleted")
    tables.write_history(spark, versions, sink)
    tables.publish_history(spark, sink, name)
    return tables.read_history(spark, sink)


def customer_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's segment, active contracts and monthly fees over time, by currency."""
    return customer_value(table(spark, folder, "contract_feed"), table(spark, folder, "customer_feed"))


def erase_deleted_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Landed files without deleted customers' records; feed and history copies lose those customers' names, phones and emails."""
    feed = table(spark, folder, "customer_feed")
    stored = {"customer_feed": feed, "customer_history": table(spark, folder, "customer_history")}
    erased = erasure.deleted_keys(feed, "customer_id", "updated_at", "deleted_at", NOW)
    return erasure.erase(spark, table(spark, folder, "landing_files"), stored, erased, "customer_id", "customer_id", PERSONAL,
                         root or tables.run_folder(spark, "erase_deleted_customers"))


def current_customers(versions: DataFrame) -> DataFrame:
    """Open customer versions with a tidy country and the credit limit as a number, NULL if it isn't one."""
    limit = F.trim("credit_limit")
    amount = F.when(limit.rlike(r"\A-?[0-9]{1,16}([.][0-9]{1,2})?\z"), limit.try_cast("decimal(18,2)"))
    return versions.withColumns({"country": F.nullif(F.trim("country"), F.lit("")), "credit_limit": amount})


def credit_by_country(customers: DataFrame) -> DataFrame:
    total = F.sum(F.coalesce("credit_limit", F.lit(0))).cast("decimal(28,2)")
    return customers.groupBy("country").agg(F.count("*").alias("customers"), total.alias("credit_limit"))


def customer_layers(root: str) -> Layers:
    return Layers(root, LANDED_CUSTOMER, RAW_COLUMNS, current_customers, credit_by_country)


def refresh_all_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Credit limits by country as two runs over the landed customer files leave them; the second loads only new files."""
    layers = customer_layers(root or tables.run_folder(spark, "refresh_all_layers"))
    files = table(spark, folder, "landing_files").join(table(spark, folder, "landing_manifest"), "file_id", "left")
    reports = spark.createDataFrame([], "run int, country string, customers bigint, credit_limit decimal(28,2)")
    for run, seen in enumerate((files.where(F.col("landed_at") < ts_lit(SECOND_RUN)), files), start=1):
        if not refresh(spark, layers, seen, str(run)):
            raise RuntimeError(f"run {run} failed; see {layers.path('log')}")
        # By its files, since the name moves on with the next run.
        for newest in tables.committed_folders(spark, layers.path("report"))[-1:]:
            reports = reports.unionByName(spark.read.parquet(layers.path("report", newest)).select(F.lit(run).alias("run"), "*"))
    return reports
