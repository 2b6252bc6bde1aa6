"""Held-out accuracy of the learned helpers on rows built for the test."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clubtally.operators import models
from clubtally.operators.loading import type_expenses
from clubtally.plans import club
from clubtally.sources.sheets import SHARED_EXPENSE_SCHEMA

# Invented expense descriptions whose words point at a category.
WORDS = {
    "Dining out": ["dinner", "noodles", "hotpot", "ramen"],
    "Taxi": ["taxi", "cab", "ride", "airport"],
    "Clothing": ["jacket", "socks", "shirt", "shoes"],
    "Taxes": ["tax", "duty", "stamp", "levy"],
}


def _expenses(spark, n=600, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cat = rng.choice(sorted(WORDS))
        desc = f"{rng.choice(WORDS[cat])} with friends {rng.randint(1, 9)}"
        rows.append((i, desc, str(rng.randint(50, 900)), "2024-01-05T10:00:00Z", {"name": cat}, [],
                     None))
    return type_expenses(spark.createDataFrame(rows, SHARED_EXPENSE_SCHEMA))


def test_category_classifier_held_out_accuracy(spark):
    data = _expenses(spark)
    train, test = data.randomSplit([0.75, 0.25], seed=3)
    model = models.train_category_classifier(train)
    scored = models.predict_categories(model, test.withColumn("category_name", F.lit(None)))
    truth = test.select("expense_id", F.col("category_name").alias("truth"))
    acc = (scored.join(truth, "expense_id")
                 .select(F.avg((F.col("predicted_category") == F.col("truth")).cast("double")))
                 .first()[0])
    assert acc > 0.9


def test_unmapped_categories_are_never_predicted(spark):
    data = _expenses(spark, n=200).withColumn(
        "category_name", F.when(F.col("expense_id") % 2 == 0, "Odds and ends").otherwise(F.col("category_name")))
    filled = models.predict_categories(models.train_category_classifier(data), data)
    assert {r[0] for r in filled.select("filled_category").distinct().collect()} <= set(WORDS)


def test_fill_prefers_known_and_near_names(spark):
    data = _expenses(spark, n=200)
    model = models.train_category_classifier(data)
    odd = data.limit(3).withColumn(
        "category_name", F.element_at(F.array(F.lit(" taxi"), F.lit("Taxes"), F.lit("Unknown")),
                                      (F.col("expense_id") % 3 + 1).cast("int")))
    filled = {r.category_name: r.filled_category
              for r in models.predict_categories(model, odd).collect()}
    assert filled[" taxi"] == "Taxi" and filled["Taxes"] == "Taxes"
    assert filled["Unknown"] in WORDS


def test_debtor_risk_ranks_members_at_a_later_run(spark, data_dir):
    history = club.billing_run_history(spark, f"{data_dir}/sf0.001").checkpoint()
    known = models.run_features(history.where("run_date <= '2024-06-30'"))
    model = models.train_debtor_risk(known)
    scored = models.score_debtor_risk(model, known.where("run_date = '2024-06-30'"))
    later = history.where("run_date = '2024-07-31'").select("member_id", F.col("is_debtor").cast("double").alias("label"))
    judged = scored.join(later, "member_id")
    assert judged.select("label").distinct().count() == 2
    assert BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(judged) > 0.8


def test_features_look_one_run_ahead(spark):
    # Made-up runs: A owes again after a month without a bill, B stops owing.
    rows = [("A", "2023-01-31", True, 5), ("A", "2023-03-31", True, 7), ("B", "2023-01-31", True, 5), ("B", "2023-02-28", False, 0), ("B", "2023-03-31", True, 3)]
    history = spark.createDataFrame(rows, "member_id string, run_date string, is_debtor boolean, balance int").selectExpr(
        "member_id", "CAST(run_date AS DATE) AS run_date", "is_debtor", "balance", "balance AS total_amount", "0 AS paid_amount", "'x' AS tier")
    got = {(r.member_id, r.run_date.month): r.owes_next for r in models.run_features(history).collect()}
    assert got == {("A", 1): False, ("A", 3): None, ("B", 1): False, ("B", 2): True, ("B", 3): None}
