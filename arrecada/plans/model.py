"""Learn each certificate's probability of being paid, to refresh recovery scores.

Each certificate is described by its latest debt line: debt type, age in
years, balance (log scale, sign kept) and collection phase.  The label is
whether that line's status is exactly 'Paga'.  A logistic regression from
Spark ML is trained on a deterministic 80% of certificates (by a hash of the
number) and scored on all of them; the other 20% measure it.  Training is
distributed like any other Spark job; only the coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrecada.functions.categories import STATUS_PAID
from arrecada.functions.money import to_cents
from arrecada.plans.dimensions import status_dimension
from arrecada.plans.reports import AS_OF_YEAR
from arrecada.plans.versions import latest_line
from arrecada.sources.feeds import Feeds

HOLDOUT_PERCENT = 20


def certificate_features(feeds: Feeds, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """One row per certificate: features of its latest line and the paid label."""
    latest = latest_line(feeds.debts)
    paid_codes = (status_dimension(feeds).where(F.col("nome_situacao") == STATUS_PAID)
                  .select(F.col("cod_situacao_nk").alias("codSituacaoCDA"),
                          F.lit(1.0).alias("_paid")))
    balance = to_cents(F.col("ValSaldo")).cast("double")
    rows = latest.join(F.broadcast(paid_codes), "codSituacaoCDA", "left")  # at most a few codes
    return rows.select(
        "numCDA",
        F.coalesce(F.col("idNaturezaDivida").cast("string"), F.lit("none")).alias("tipo"),
        F.coalesce(F.col("codFaseCobranca").cast("string"), F.lit("none")).alias("fase"),
        (F.lit(as_of_year) - F.col("anoInscricao")).cast("double").alias("idade"),
        (F.signum(F.coalesce(balance, F.lit(0.0)))
         * F.log1p(F.abs(F.coalesce(balance, F.lit(0.0))))).alias("saldo_log"),
        F.col("ValSaldo").isNull().cast("double").alias("saldo_ausente"),
        F.coalesce(F.col("_paid"), F.lit(0.0)).alias("label"),
        (F.pmod(F.xxhash64("numCDA"), F.lit(100)) < HOLDOUT_PERCENT).alias("holdout"))


def recovery_pipeline() -> Pipeline:
    """Indexing and one-hot coding of type and phase, then a logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCols=["tipo", "fase"], outputCols=["tipo_i", "fase_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["tipo_i", "fase_i"], outputCols=["tipo_v", "fase_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["tipo_v", "fase_v", "idade", "saldo_log", "saldo_ausente"],
                        outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.001, labelCol="label"),
    ])


def recovery_probability_model(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per certificate: the learned probability of being paid, its label and split."""
    data = certificate_features(feeds)
    model = recovery_pipeline().fit(data.where(~F.col("holdout")))
    scored = model.transform(data)
    return scored.select(
        "numCDA", F.round(vector_to_array("probability")[1], 4).alias("prob_paga"),
        F.col("label").cast("int").alias("paga"), "holdout")


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the probabilities on the held-out certificates."""
    held = scored.where(F.col("holdout")).select(
        F.col("prob_paga").alias("rawPrediction"), F.col("paga").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction").evaluate(held)
