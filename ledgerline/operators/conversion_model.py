"""Chance that a submitted quotation turns into an order.

Label: a submitted quotation is converted when some submitted sales order
item names it. Features come only from the quotation itself, its lines and
its customer record (never from orders, invoices or the quotation's status,
which would reveal the answer). A Spark ML pipeline indexes and encodes the
categorical fields, assembles numeric ones and fits a logistic regression on
quotations dated before the cutoff; quotations on or after it are scored.
Training and scoring are distributed like any other Spark job.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.joins import join_bounded
from ledgerline.operators.report import submitted_order_lines
from ledgerline.policy import BLOCKED_ITEM_GROUP

CATEGORICAL = ("company", "currency", "selling_price_list", "workflow_state", "customer_group", "territory")
NUMERIC = (
    "log_value", "pct", "pct_missing", "discount_share", "tax_share", "validity_days", "month_of_year",
    "n_lines", "has_lines", "log_qty", "n_groups", "blocked_share", "mean_line_discount",
)


def conversion_labels(quotation: DataFrame, sales_order: DataFrame) -> DataFrame:
    """(name, label) for every submitted quotation: 1.0 when a submitted order names it."""
    ordered = submitted_order_lines(sales_order).select(F.col("prevdoc_docname").alias("name")).distinct()
    return (
        quotation.where(F.col("docstatus") == 1)
        .select("name")
        .join(ordered.withColumn("label", F.lit(1.0)), "name", "left")
        .select("name", F.coalesce("label", F.lit(0.0)).alias("label"))
    )


def quotation_features(
    quotation: DataFrame, quotation_item: DataFrame, customer_master: DataFrame
) -> DataFrame:
    """One feature row per submitted quotation, from header, lines and customer."""
    lines = quotation_item.groupBy(F.col("parent").alias("name")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("qty").cast("double").alias("sum_qty"),
        F.count_distinct("item_group").alias("n_groups"),
        F.avg(F.when(F.col("item_group") == BLOCKED_ITEM_GROUP, 1.0).otherwise(0.0)).alias("blocked_share"),
        F.avg(F.col("discount_percentage").cast("double")).alias("mean_line_discount"),
    )
    customers = customer_master.select(F.col("name").alias("party_name"), "customer_group", "territory")
    q = quotation.where(F.col("docstatus") == 1)
    base = F.col("base_grand_total").cast("double")
    net = F.col("net_total").cast("double")
    # One customer can hold a large share of quotations: the per-customer side
    # is broadcast after a size check instead of shuffled by customer.
    feats = join_bounded(q.join(lines, "name", "left"), customers, "party_name", "left").select(
        "name",
        "transaction_date",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(base, F.lit(0.0)), F.lit(0.0))).alias("log_value"),
        F.coalesce(F.col("additional_discount_percentage").cast("double"), F.lit(0.0)).alias("pct"),
        F.col("additional_discount_percentage").isNull().cast("double").alias("pct_missing"),
        F.coalesce(F.col("discount_amount").cast("double") / F.nullif(net, F.lit(0.0)), F.lit(0.0)).alias("discount_share"),
        F.coalesce(F.col("total_taxes_and_charges").cast("double") / F.nullif(net, F.lit(0.0)), F.lit(0.0)).alias("tax_share"),
        F.coalesce(F.datediff("valid_till", "transaction_date").cast("double"), F.lit(0.0)).alias("validity_days"),
        F.month("transaction_date").cast("double").alias("month_of_year"),
        F.coalesce(F.col("n_lines").cast("double"), F.lit(0.0)).alias("n_lines"),
        F.col("n_lines").isNotNull().cast("double").alias("has_lines"),
        F.log1p(F.greatest(F.coalesce("sum_qty", F.lit(0.0)), F.lit(0.0))).alias("log_qty"),
        F.coalesce(F.col("n_groups").cast("double"), F.lit(0.0)).alias("n_groups"),
        F.coalesce("blocked_share", F.lit(0.0)).alias("blocked_share"),
        F.coalesce("mean_line_discount", F.lit(0.0)).alias("mean_line_discount"),
    )
    return feats


def conversion_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_oh" for c in CATEGORICAL]], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=25)
    return Pipeline(stages=[indexer, encoder, assembler, scaler, model])


def quotation_conversion_model(
    quotation: DataFrame,
    quotation_item: DataFrame,
    sales_order: DataFrame,
    customer_master: DataFrame,
    cutoff: dt.date = dt.date(2026, 7, 1),
) -> DataFrame:
    """(name, p_ordered) for every submitted quotation dated on or after `cutoff`."""
    feats = quotation_features(quotation, quotation_item, customer_master).join(
        conversion_labels(quotation, sales_order), "name"
    )
    # Every pipeline stage reads the training rows again, so they are cached once.
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(F.col("transaction_date") < F.lit(cutoff))
    score = feats.where(F.col("transaction_date") >= F.lit(cutoff))
    fitted = conversion_pipeline().fit(train)
    return fitted.transform(score).select("name", vector_to_array("probability")[1].alias("p_ordered"))
