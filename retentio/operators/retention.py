"""Retention over time: cohorts, moves between products, and the chance of another purchase."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators import rfv
from retentio.operators.reports import PRE_PAGO, RECARGA, cross_product_adoption


def product_retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Per product and month of first purchase: the customers who still buy it in
    each later month, and those who only buy the other product.

    All follows from one small table of the months in which each customer bought
    each product."""
    bought = lambda product: F.max(F.col("PRODUTO_PADRONIZADO") == product)
    months = (
        rfv.positive_amounts(transactions)
        .where(F.col("ID_PESSOA").isNotNull() & F.col("DATA").isNotNull() & F.col("PRODUTO_PADRONIZADO").isin(PRE_PAGO, RECARGA))
        .groupBy("ID_PESSOA", F.trunc("DATA", "month").alias("month"))
        .agg(bought(PRE_PAGO).alias("voucher"), bought(RECARGA).alias("top_up"))
    )
    customer = Window.partitionBy("ID_PESSOA")

    def member(product: str, own: str, other: str):
        first = F.min(F.when(F.col(own), F.col("month"))).over(customer)
        return F.struct(F.lit(product).alias("PRODUTO"), first.alias("cohort_month"), F.col(own).alias("same"),
                        (~F.col(own) & F.col(other)).alias("other_only"))

    active = months.select("month", F.array(member(PRE_PAGO, "voucher", "top_up"), member(RECARGA, "top_up", "voucher")).alias("cohorts"))
    active = active.select("month", F.inline("cohorts")).where("month >= cohort_month")
    number = F.months_between("month", "cohort_month").cast("int").alias("month_no")
    counts = active.groupBy("PRODUTO", "cohort_month", number).agg(
        F.count_if("same").alias("n_same"), F.count_if("other_only").alias("n_other_only"))
    # Everyone buys the product in the month that defines the cohort.
    size = F.max(F.when(F.col("month_no") == 0, F.col("n_same"))).over(Window.partitionBy("PRODUTO", "cohort_month"))
    return counts.select("PRODUTO", "cohort_month", "month_no", size.alias("n_cohort"), "n_same", "n_other_only")


def migration_revenue(customers: DataFrame, transactions: DataFrame, window: int = 90,
                      reference_date: _dt.date = rfv.REFERENCE_DATE) -> DataFrame:
    """What customers spent in the ``window`` days before and after their first
    digital top-up, for those who moved to it from the prepaid voucher, per month
    of the move.  Moves whose window is not over by ``reference_date`` are left out."""
    moved = cross_product_adoption(customers, transactions).where(
        (F.col("status") == "migrated") & (F.date_add("first_recarga", window) <= F.lit(reference_date)))
    moved = moved.select("ID_PESSOA", F.col("first_recarga").alias("moved_on"))
    # One row per customer, day and kind of product, however often someone buys.
    voucher = F.coalesce(F.col("PRODUTO_PADRONIZADO") == PRE_PAGO, F.lit(False)).alias("voucher")
    daily = rfv.positive_amounts(transactions).where("DATA is not null").groupBy("ID_PESSOA", "DATA", voucher).agg(F.sum("VALOR_TRANSACAO").alias("value"))
    days = F.datediff("DATA", "moved_on")
    total = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("value"))), F.lit(0)).cast("decimal(28,2)")
    after = days.between(0, window - 1)
    each = moved.join(daily, "ID_PESSOA").groupBy("ID_PESSOA", "moved_on").agg(
        total(days.between(-window, -1)).alias("value_before"), total(after).alias("value_after"), total(after & F.col("voucher")).alias("voucher_after"))
    return each.groupBy(F.trunc("moved_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_customers"), *(F.sum(c).cast("decimal(28,2)").alias(c) for c in ("value_before", "value_after", "voucher_after")),
        F.count_if(F.col("value_after") < F.col("value_before")).alias("n_lower"))


def migration_curve(customers: DataFrame, transactions: DataFrame, reference_date: _dt.date = rfv.REFERENCE_DATE) -> DataFrame:
    """The share of prepaid-voucher customers, by tier, who have not yet bought the
    digital top-up so many days after their first voucher.

    Customers who still wait count until ``reference_date`` (the Kaplan-Meier
    estimate), so recent ones don't make the move look slower than it is."""
    first = lambda product: F.min(F.when(F.col("PRODUTO_PADRONIZADO") == product, F.col("DATA")))
    starts = (
        rfv.positive_amounts(transactions).where(F.col("DATA") <= F.lit(reference_date))
        .groupBy("ID_PESSOA").agg(first(PRE_PAGO).alias("voucher"), first(RECARGA).alias("top_up"))
        .where("voucher is not null and (top_up is null or top_up > voucher)")
    )
    waits = starts.select("ID_PESSOA", F.col("top_up").isNotNull().alias("moved"),
                          F.datediff(F.coalesce("top_up", F.lit(reference_date)), "voucher").alias("days"))
    counts = customers.select("ID_PESSOA", "NIVEL_CLIENTE").distinct().join(waits, "ID_PESSOA").groupBy("NIVEL_CLIENTE", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("moved").alias("n_moved"))
    # One row per tier and number of days from here on.
    tier = Window.partitionBy("NIVEL_CLIENTE")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(tier.orderBy(F.desc("days")))).where("n_moved > 0")
    return at_risk.select("NIVEL_CLIENTE", "days", "n_at_risk", "n_moved",
                          F.product(1 - F.col("n_moved") / F.col("n_at_risk")).over(tier.orderBy("days")).alias("share_waiting"))


def monthly_segments(transactions: DataFrame, first: _dt.date, last: _dt.date, bands: rfv.Bands = rfv.DEFAULT_BANDS) -> DataFrame:
    """Every customer's RFV segment at each month start from ``first`` to ``last``,
    as it was known then, and the one of the month before.

    Purchases are summed up per customer and month once; totals run over these few
    rows, and each total is repeated for the months until the next purchase."""
    next_start = F.add_months(F.trunc(F.date_sub("DATA", 1), "month"), 1)
    monthly = (
        rfv.positive_amounts(transactions)
        .where(F.col("ID_PESSOA").isNotNull() & (F.col("DATA") <= F.lit(last)))
        .groupBy("ID_PESSOA", F.greatest(next_start, F.lit(first)).alias("since"))
        .agg(F.max("DATA").alias("latest"), F.count(F.lit(1)).alias("n"), F.sum("VALOR_TRANSACAO").alias("value"))
    )
    by_month = Window.partitionBy("ID_PESSOA").orderBy("since")
    until = F.coalesce(F.add_months(F.lead("since").over(by_month), -1), F.lit(last))
    known = monthly.select(
        "ID_PESSOA", F.max("latest").over(by_month).alias("latest"), F.sum("n").over(by_month).alias("frequencia"),
        F.sum("value").over(by_month).cast("decimal(28,2)").alias("valor_total"),
        F.sequence("since", until, F.expr("interval 1 month")).alias("months"))
    dated = known.withColumn("ref_date", F.explode("months")).withColumn("recencia_dias", F.datediff("ref_date", "latest"))
    scored = dated.select(
        "ref_date", "ID_PESSOA", "recencia_dias", "frequencia", "valor_total",
        rfv.score_at_most(F.col("recencia_dias"), bands.recency).alias("r_score"),
        rfv.score_at_least(F.col("frequencia"), bands.frequency).alias("f_score"),
        rfv.score_at_least(F.col("valor_total"), bands.value).alias("v_score"))
    named = scored.withColumn("rfv_score", F.expr("r_score + f_score + v_score")).withColumn("cluster_rfv", rfv.segment_name(F.col("rfv_score")))
    # A customer once known has a row in every later month, so the row before is the month before.
    return named.withColumn("cluster_before", F.lag("cluster_rfv").over(Window.partitionBy("ID_PESSOA").orderBy("ref_date")))


#: Days before the cut-off in which purchases are counted separately.
RECENT = (30, 60, 120, 240)
FEATURES = ["purchases", *(f"last_{days}" for days in RECENT), "recency"]


def purchase_features(purchases: DataFrame, cutoff: _dt.date) -> DataFrame:
    """ID_PESSOA and logarithms of purchase counts and of the days since the last one, all before ``cutoff``."""
    age = F.datediff(F.lit(cutoff), "DATA")
    return purchases.where(F.col("DATA") < F.lit(cutoff)).groupBy("ID_PESSOA").agg(
        F.log1p(F.count(F.lit(1))).alias("purchases"), *(F.log1p(F.count_if(age <= days)).alias(f"last_{days}") for days in RECENT),
        F.log1p(F.min(age)).alias("recency"))


def _with_outcome(rows: DataFrame, purchases: DataFrame, cutoff: _dt.date, horizon: int) -> DataFrame:
    """``rows`` with ``bought``: whether the customer buys within ``horizon`` days from ``cutoff`` on."""
    later = purchases.where(F.col("DATA").between(F.lit(cutoff), F.lit(cutoff + _dt.timedelta(days=horizon - 1))))
    return rows.join(later.select("ID_PESSOA").distinct().withColumn("bought", F.lit(True)), "ID_PESSOA", "left").withColumn(
        "bought", F.coalesce("bought", F.lit(False)))


class RepurchaseModel:
    """The chance that a customer buys again within ``horizon`` days, by logistic regression.

    Learned only from ``purchases`` (ID_PESSOA, DATA) before ``cutoff``: from what
    was known a horizon earlier and what customers did since.  Where nobody or
    everybody bought again, or there are no earlier purchases, the chance grows
    with the number of purchases alone."""

    def __init__(self, purchases: DataFrame, cutoff: _dt.date, horizon: int = 60):
        start = cutoff - _dt.timedelta(days=horizon)
        known = _with_outcome(purchase_features(purchases, start), purchases, start, horizon).withColumn("label", F.col("bought").cast("double"))
        self._vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        outcomes = known.agg(F.count_if("bought").alias("yes"), F.count_if(~F.col("bought")).alias("no")).first()
        self._model = None
        if outcomes.yes and outcomes.no:
            self._model = LogisticRegression(regParam=0.001, maxIter=50).fit(self._vectors.transform(known))

    def score(self, features: DataFrame) -> DataFrame:
        """``features`` with ``score``, from 0 to 1."""
        if self._model is None:
            return features.withColumn("score", 1 - F.exp(-F.col("purchases")))
        scored = self._model.transform(self._vectors.transform(features))
        return scored.select(*features.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("score"))


def repurchase_propensity(purchases: DataFrame, cutoff: _dt.date, horizon: int = 60) -> DataFrame:
    """ID_PESSOA, score and bought of every customer with a purchase before ``cutoff``."""
    scored = RepurchaseModel(purchases, cutoff, horizon).score(purchase_features(purchases, cutoff))
    return _with_outcome(scored.select("ID_PESSOA", "score"), purchases, cutoff, horizon)


def ranking_quality(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``bought``."""
    rows = scored.select("score", F.col("bought").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(rows)
