"""Learned helpers built with Spark ML (distributed training and scoring).

* Category classifier: predicts an expense's service category from its
  description words and cost, to fill missing or unmapped categories.
* Debtor risk model: scores members by the chance that they owe more than
  the tolerance at the next billing run, from how past runs turned out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubtally.config import CATEGORY_MAP, DEFAULT_LABELS

TEXT_FEATURES = 1 << 14


def _expense_features(expenses: DataFrame) -> DataFrame:
    return expenses.select(
        "expense_id", "category_name",
        F.coalesce(F.lower("description"), F.lit("")).alias("_text"),
        F.log1p(F.greatest(F.coalesce(F.col("cost").cast("double"), F.lit(0.0)), F.lit(0.0)))
         .alias("_log_cost"),
    )


def train_category_classifier(expenses: DataFrame, max_iter: int = 50, reg: float = 0.01,
                              mapping: dict | None = None) -> PipelineModel:
    """Multinomial logistic regression over description words and log cost.

    Trains on expenses whose category the bookkeeping mapping knows, so every
    prediction is one that can be booked.  The returned model
    needs no label column, so it scores expenses with missing or unknown
    categories too.
    """
    labelled = _expense_features(expenses).where(
        F.col("category_name").isin(*(CATEGORY_MAP if mapping is None else mapping)))
    indexer = StringIndexer(inputCol="category_name", outputCol="label").fit(labelled)
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[\s\p{Punct}]+",
                       minTokenLength=1),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["_tfidf", "_log_cost"], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(labelled))
    return PipelineModel(stages=model.stages + [
        IndexToString(inputCol="prediction", outputCol="predicted_category",
                      labels=indexer.labelsArray[0])])


def predict_categories(model: PipelineModel, expenses: DataFrame,
                       mapping: dict | None = None) -> DataFrame:
    """Prediction per expense, and the category name to book.

    A name the bookkeeping mapping knows is kept; a name that differs from a
    known one only by case or surrounding spaces takes that known name; a
    missing or unknown name takes the prediction.
    """
    known = list((CATEGORY_MAP if mapping is None else mapping).keys())
    scored = model.transform(_expense_features(expenses))
    confidence = F.array_max(vector_to_array("probability"))
    name = F.col("category_name")
    folded = F.create_map(*[x for k in known for x in (F.lit(k.strip().lower()), F.lit(k))])
    near = F.try_element_at(folded, F.when(name.isNotNull(), F.lower(F.trim(name))))
    filled = (F.when(name.isin(*known), name)
               .otherwise(F.coalesce(near, F.col("predicted_category"))))
    return scored.select("expense_id", "category_name", "predicted_category",
                         confidence.alias("confidence"), filled.alias("filled_category"))


def category_predictions(expenses: DataFrame) -> DataFrame:
    """Train on the current expenses and predict a category for each."""
    return predict_categories(train_category_classifier(expenses), expenses)


RISK_FEATURES = ("owed", "owed_before", "used_lately", "paid_lately", "debtor_share", "runs", "is_member", "year_end")


def run_features(history: DataFrame, member_label: str = DEFAULT_LABELS.member) -> DataFrame:
    """What a billing run tells about each member, and whether the next one finds a debtor.

    ``history`` has a row per ``run_date``, a month end, and billed member.
    ``owes_next`` is false if the next run doesn't bill the member, and null for
    the last run.  Amounts are on a logarithmic scale.
    """
    own = Window.partitionBy("member_id").orderBy("run_date")
    past = own.rowsBetween(Window.unboundedPreceding, 0)
    scaled = lambda c: F.signum(c) * F.log1p(F.abs(c))
    amount = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    before = lambda c: F.coalesce(F.lag(amount(c)).over(own), F.lit(0.0))
    last = history.agg(F.max("run_date").alias("last_run"))
    followed = F.lead("run_date").over(own) == F.last_day(F.date_add("run_date", 1))
    owes_next = F.when(F.col("run_date") < F.col("last_run"), F.coalesce(followed & F.lead("is_debtor").over(own), F.lit(False)))
    return history.crossJoin(F.broadcast(last)).select(
        "member_id", "run_date", "balance", "is_debtor", owes_next.alias("owes_next"),
        scaled(amount("balance")).alias("owed"), scaled(before("balance")).alias("owed_before"),
        scaled(amount("total_amount") - before("total_amount")).alias("used_lately"),
        scaled(amount("paid_amount") - before("paid_amount")).alias("paid_lately"),
        F.avg(F.col("is_debtor").cast("double")).over(past).alias("debtor_share"),
        F.log1p(F.count("*").over(past)).alias("runs"), (F.col("tier") == member_label).cast("double").alias("is_member"),
        (F.month("run_date") == 12).cast("double").alias("year_end"))


def train_debtor_risk(features: DataFrame) -> PipelineModel:
    """Logistic regression of ``owes_next`` on the runs whose next run is known."""
    stages = [
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="_raw"),
        LogisticRegression(featuresCol="_raw", maxIter=100, regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(features.where("owes_next IS NOT NULL").withColumn("label", F.col("owes_next").cast("double")))


def score_debtor_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``member_id, run_date, balance, is_debtor, risk``: the risk of owing money one run later."""
    return model.transform(features).select("member_id", "run_date", "balance", "is_debtor", vector_to_array("probability")[1].alias("risk"))
