"""Track changes across loads and compact the load history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.plans.current import (
    PRODUCT_VALUES,
    get_current_lines,
    get_product_snapshots,
)
from salesflow.sinks.partitioned import PartitionedTable


def build_product_history(staged_products: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product version and its validity dates.

    A new version starts when any attribute differs from the product's previous load. Loads that omit the product
    neither close nor open a version. Each product has one snapshot per load, which bounds the window size.
    """
    window = Window.partitionBy("product_id").orderBy("part_dt")
    attributes = F.struct(*PRODUCT_VALUES)
    version_starts = (
        get_product_snapshots(staged_products)
        .withColumns(
            {
                "is_start": ~attributes.eqNullSafe(F.lag(attributes).over(window)),
                "load_before": F.lag("part_dt").over(window),
                "last_load": F.max("part_dt").over(Window.partitionBy("product_id")),
            }
        )
        .filter("is_start")
    )
    return version_starts.select(
        "product_id",
        F.row_number().over(window).alias("version_no"),
        *PRODUCT_VALUES,
        F.col("part_dt").alias("valid_from"),
        F.lead("part_dt").over(window).alias("valid_to"),
        F.coalesce(F.lead("load_before").over(window), "last_load").alias("last_seen"),
    )


def catalogue_changes(staged_products: DataFrame) -> DataFrame:
    """Return the products ``added``, ``removed`` or ``changed`` between consecutive catalogue loads."""
    # There is one date per load, so the array grows by at most one element per day.
    load_dates = staged_products.agg(F.sort_array(F.collect_set("part_dt"))).scalar()
    snapshots = get_product_snapshots(staged_products).select(
        "product_id",
        (F.array_position(load_dates, F.col("part_dt")).cast("int") - 1).alias(
            "load_no"
        ),
        F.struct(*PRODUCT_VALUES).alias("listing"),
    )
    window = Window.partitionBy("product_id").orderBy("load_no")
    load_no = F.col("load_no")
    listing = F.col("listing")
    with_adjacent_loads = snapshots.withColumns(
        {
            "before": F.when(
                F.lag(load_no).over(window) == load_no - 1, F.lag(listing).over(window)
            ),
            "is_in_next": F.lead(load_no).over(window).eqNullSafe(load_no + 1),
        }
    )
    transitions = F.array(
        F.when(
            load_no > 0,
            F.struct(
                load_no.alias("to_load"),
                F.col("before").alias("old"),
                listing.alias("new"),
            ),
        ),
        F.when(
            ~F.col("is_in_next"),
            F.struct(
                (load_no + 1).alias("to_load"),
                listing.alias("old"),
                F.lit(None).alias("new"),
            ),
        ),
    )
    old, new = F.col("old"), F.col("new")
    changed_fields = F.concat_ws(
        ",",
        *[F.when(~old[name].eqNullSafe(new[name]), name) for name in PRODUCT_VALUES],
    )
    return (
        with_adjacent_loads.select("product_id", F.inline(transitions))
        .filter(~old.eqNullSafe(new))
        .select(
            F.get(load_dates, F.col("to_load")).alias("part_dt"),
            "product_id",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.when(old.isNotNull() & new.isNotNull(), changed_fields).alias(
                "changed_fields"
            ),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
        .filter(F.isnotnull("part_dt"))
    )


def compact_orders(staged_orders: DataFrame, target: PartitionedTable) -> DataFrame:
    """Copy only the current order lines to ``target`` and return the retained row and order counts per load.

    The source is never modified, so an interrupted run loses no data: rerun it, and switch readers to
    ``target`` once it succeeds. ``target`` must not contain any other data.
    """
    target.replace_days(get_current_lines(staged_orders))
    counts_before = staged_orders.groupBy("part_dt").agg(
        F.count("*").alias("rows_before")
    )
    counts_after = (
        target.read()
        .groupBy("part_dt")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("order_id").alias("orders_after"),
        )
    )
    return counts_before.join(counts_after, "part_dt", "left").fillna(0)
