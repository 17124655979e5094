"""Predict the probability that a new order will be deleted, using only its create event."""

import math
from dataclasses import astuple, dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from rowtide.entities import CREATE, DELETE, ORDERS
from rowtide.functions.times import utc_hour
from rowtide.operators.frequent import find_frequent_values
from rowtide.sources.literals import create_literal_df
from rowtide.storage.tables import Table

# Fraction of all orders at which an account is treated as shared, e.g. a guest login.
_SHARED_ACCOUNT_THRESHOLD = 0.05
_NIGHT_END_HOUR = 6
_MODEL_SCHEMA = "amount_cap double, shared_accounts array<bigint>, intercept double, weights array<double>"


def label_create_events(order_events: DataFrame) -> DataFrame:
    """Return each order's first create event, with `created_ms` and the `was_deleted` label."""
    is_create = (col("_cdc_op") == CREATE) & col("_cdc_ts_ms").isNotNull()
    create_event = struct(col("_cdc_ts_ms").alias("created_ms"), "_seq", *ORDERS.values)
    orders = (
        order_events.filter(col("_cdc_op").isin(CREATE, DELETE))
        .groupBy("order_id")
        .agg(
            F.min(when(is_create, create_event)).alias("create"),
            bool_or(col("_cdc_op") == DELETE).alias("was_deleted"),
        )
    )
    return (
        orders.dropna(subset="create")
        .select("order_id", "create.*", "was_deleted")
        .drop("_seq")
    )


@dataclass(frozen=True)
class DeletionRiskModel:
    """A logistic regression on order amount, hour of day and account type.

    Attributes:
        amount_cap: Amounts are clipped to this value so that data entry errors don't skew the fit.
        shared_accounts: Customer IDs that account for a large share of the training orders.
    """

    amount_cap: float
    shared_accounts: list[int]
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, labelled_events: DataFrame) -> Self:
        """Fit the model on the output of `label_create_events`, which is scanned several times."""
        order_count, deleted_count, amount_cap = labelled_events.agg(
            count("*"),
            count_if("was_deleted"),
            percentile_approx(col("amount").cast("double"), 0.995, accuracy=1000),
        ).first()
        frequent_customers = find_frequent_values(
            labelled_events, ["customer_id"], _SHARED_ACCOUNT_THRESHOLD
        ).collect()
        baseline_model = cls(
            amount_cap=max(amount_cap or 0.0, 0.0),
            shared_accounts=sorted(row["value"] for row in frequent_customers),
            intercept=math.log(
                (deleted_count + 0.5) / (order_count - deleted_count + 0.5)
            ),
            weights=[],
        )
        if deleted_count in (0, order_count):
            return baseline_model

        training_df = labelled_events.select(
            array_to_vector(array(*baseline_model._features())).alias("features"),
            col("was_deleted").cast("double").alias("label"),
        )
        # Scale regularisation by 1/n so that it acts as a fixed prior and weakens with more data.
        lr_model = LogisticRegression(regParam=1 / order_count, tol=1e-5).fit(
            training_df
        )
        return replace(
            baseline_model,
            intercept=lr_model.intercept,
            weights=lr_model.coefficients.tolist(),
        )

    @classmethod
    def load(cls, table: Table) -> Self:
        return cls(*table.read().first())

    def save(self, table: Table) -> None:
        table.replace(create_literal_df(table.spark, [astuple(self)], _MODEL_SCHEMA))

    def risk(self) -> Column:
        """Return the deletion probability for rows with `amount`, `order_date` and `customer_id`."""
        terms = (
            weight * feature for weight, feature in zip(self.weights, self._features())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def _features(self) -> list[Column]:
        has_positive_amount = coalesce(col("amount") > 0, lit(False))
        capped_amount = least(col("amount").cast("double"), lit(self.amount_cap))
        features = [
            when(has_positive_amount, log1p(capped_amount)),
            ~has_positive_amount,
            utc_hour("order_date") < _NIGHT_END_HOUR,
            col("customer_id").isin(self.shared_accounts),
        ]
        return [zeroifnull(feature.cast("double")) for feature in features]
