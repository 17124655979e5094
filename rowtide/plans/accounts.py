"""Detection of linked customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rowtide.operators.components import connected_components
from rowtide.operators.skew import lookup_join
from rowtide.storage.scratch import materialize


def find_linked_accounts(order_log: DataFrame) -> DataFrame:
    """Group customers that are connected through reassigned orders.

    Return every customer in the log with `group_id` (the group's smallest ID) and `group_size`.
    """
    owners = order_log.filter(col("customer_id").isNotNull()).select(
        "order_id", "customer_id"
    )
    # Linking each owner to the order's smallest customer ID connects them all without
    # generating every pair.
    reassigned_orders = materialize(
        owners.groupBy("order_id")
        .agg(F.min("customer_id").alias("left"), F.max("customer_id").alias("greatest"))
        .filter(col("left") < col("greatest"))
    )
    edges = lookup_join(
        owners.distinct(), reassigned_orders, ["order_id"], "inner", owners
    ).select("left", col("customer_id").alias("right"))
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    customers = owners.select("customer_id").distinct()
    return customers.join(components, "customer_id", "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
