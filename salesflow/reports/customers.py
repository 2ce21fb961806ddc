"""Customer value, retention and duplicate accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.numbers import money_sum
from salesflow.functions.text import extract_digits, fold_label
from salesflow.operators.components import connected_components
from salesflow.operators.joins import skew_join
from salesflow.operators.ranking import quantile_scores
from salesflow.operators.rows import require_keys
from salesflow.plans.current import current_orders
from salesflow.schemas import MONEY_SUM
from salesflow.storage import materialize

# An email or phone number shared by more accounts than this is treated as a placeholder, e.g. a shop's own number.
MAX_ACCOUNTS_PER_CONTACT = 20


def compute_customer_totals(staged_orders: DataFrame) -> DataFrame:
    """Compute the latest order date, order count and revenue per customer."""
    return (
        current_orders(staged_orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").cast("date").alias("last_order_day"),
            F.count("*").alias("order_count"),
            money_sum(F.col("total_amount")).alias("revenue"),
        )
    )


def compute_rfm_scores(staged_orders: DataFrame) -> DataFrame:
    """Score each `compute_customer_totals` metric from 1 to 5 by the exact fraction of customers with a lower value."""
    measures = {
        "recency_score": F.unix_date("last_order_day").cast(MONEY_SUM),
        "frequency_score": F.col("order_count").cast(MONEY_SUM),
        "revenue_score": F.col("revenue"),
    }
    return quantile_scores(
        materialize(compute_customer_totals(staged_orders)), measures, grades=5
    )


def cohort_retention(staged_orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts, defined by first order week.

    Orders are pre-aggregated by customer and week, so each customer's window partition has one row per
    calendar week regardless of order volume.
    """
    week = F.col("week")
    cohort_week = F.col("cohort_week")
    active_customers = F.col("active_customers")
    cohort_size = F.max(active_customers).over(Window.partitionBy(cohort_week))
    return (
        current_orders(staged_orders)
        .groupBy(
            "customer_id",
            F.trunc(F.col("order_date").cast("date"), "week").alias("week"),
        )
        .agg(money_sum(F.col("total_amount")).alias("revenue"))
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("customer_id")))
        .groupBy(
            cohort_week,
            (F.datediff(week, cohort_week) / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            cohort_week,
            "weeks_since",
            cohort_size.alias("cohort_size"),
            active_customers,
            (active_customers / cohort_size).alias("retention"),
            "revenue",
        )
    )


def find_duplicate_groups(
    customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Group accounts into connected components linked by shared email addresses or phone numbers.

    Accounts that share a contact each get an edge to the lowest customer ID among them, instead of pairwise edges.
    """
    contact_values = F.array(fold_label(F.col("email")), extract_digits(F.col("phone")))
    contacts = require_keys(
        customers.select(
            "customer_id", F.posexplode(contact_values).alias("kind", "contact")
        ),
        ["contact"],
    )
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(
            F.count("*").alias("accounts"), F.min("customer_id").alias("first_account")
        )
        .filter(F.col("accounts").between(2, max_accounts))
    )
    edges = materialize(
        skew_join(contacts, shared_contacts, ["kind", "contact"]).select(
            "customer_id", "first_account"
        )
    )
    components = connected_components(edges, "customer_id", "first_account").toDF(
        "customer_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = (
        customers.select("customer_id")
        .join(components, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    groups_with_size = skew_join(
        customer_groups, group_sizes, ["group_id"], "left"
    ).fillna({"group_size": 1})
    return groups_with_size.select("customer_id", "group_id", "group_size")
