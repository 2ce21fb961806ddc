"""Payment method usage and failure rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.dates import time_partition
from salesflow.functions.numbers import money_sum
from salesflow.functions.text import fold_label
from salesflow.plans.current import UNKNOWN


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Aggregate charge attempts, failures, and captured and refunded amounts by month and payment method.

    Refunds do not count as attempts. Payments with no timestamp are grouped under a null month to keep totals complete.
    """
    status = fold_label(F.col("status"))
    month = time_partition(F.col("paid_at"), "month").alias("paid_month")
    method = F.coalesce(fold_label(F.col("pay_method")), F.lit(UNKNOWN)).alias(
        "pay_method"
    )
    return (
        payments.groupBy(month, method)
        .agg(
            F.count_if(status.isin("captured", "failed")).alias("attempts"),
            F.count_if(status == "failed").alias("failures"),
            *[
                money_sum(F.when(status == name, F.col("amount"))).alias(name)
                for name in ("captured", "refunded")
            ],
        )
        .withColumn("failure_rate", F.try_divide("failures", "attempts"))
    )
