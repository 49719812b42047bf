"""Learned models: document category from file names, and late payment risk of invoices.

Both are Spark ML pipelines: features are built with Spark transformers,
training is distributed over the partitions of the training set, and
scoring is a map over the rows to score. Nothing is collected to the driver
except the fitted model's coefficients.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.plans.ledger import apply_payments
from ledgerline.session import checkpoint_root
from ledgerline.sources.tables import Books

# ------------------------------------------------------------ document category

HOLDOUT_DIGIT = "f"


def saved_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline written below the checkpoint folder and read back.

    A logistic regression model fresh from ``fit`` keeps its training
    summary, which refers to the session; the saved and reloaded model
    carries only its parameters and coefficients, so scoring tasks ship
    nothing else. (Naive Bayes keeps no summary and needs no round trip.)
    """
    spark = SparkSession.getActiveSession()
    path = f"{checkpoint_root(spark).rstrip('/')}/ledgerline-models/{uuid.uuid4().hex}"
    model.write().save(path)
    return PipelineModel.load(path)


def _is_holdout(id_col: str = "id") -> F.Column:
    return F.lower(F.substring(F.col(id_col), -1, 1)) == HOLDOUT_DIGIT


def file_name_classifier() -> Pipeline:
    """Words and character trigrams of the lower-cased file name, hashed, into naive Bayes."""
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, lower(file_name) AS _text FROM __THIS__"),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=False),
        RegexTokenizer(inputCol="_text", outputCol="_chars", pattern="", gaps=True, toLowercase=False,
                       minTokenLength=1),
        NGram(n=3, inputCol="_chars", outputCol="_tri"),
        SQLTransformer(statement="SELECT *, concat(_words, _tri) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=1 << 16),
        StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        NaiveBayes(smoothing=0.5, modelType="multinomial"),
    ])


def train_document_model(books: Books) -> PipelineModel:
    """Fit on library documents outside the hold-out (ids ending in 'f')."""
    train = books.documents.filter(~_is_holdout()).select("file_name", "category")
    return file_name_classifier().fit(train)


def _predicted_labels(model: PipelineModel, scored: DataFrame) -> DataFrame:
    labels = model.stages[6].labels
    label_of = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.withColumn("predicted", label_of).withColumn(
        "confidence", F.array_max(vector_to_array("probability")).cast("double"))


def document_holdout_accuracy(books: Books, model: PipelineModel) -> DataFrame:
    """Share of hold-out documents whose predicted category equals the stored one: one row."""
    hold = books.documents.filter(_is_holdout()).select("file_name", "category")
    scored = _predicted_labels(model, model.transform(hold))
    return scored.agg(F.count(F.lit(1)).alias("documents"),
                      F.avg((F.col("predicted") == F.col("category")).cast("double")).alias("accuracy"))


def document_category_model(books: Books, model: PipelineModel | None = None) -> DataFrame:
    """Predicted category and confidence for every upload."""
    model = model or train_document_model(books)
    u = books.uploads.select("batch_id", "file_index", "file_name", F.lit(None).cast("string").alias("category"))
    scored = _predicted_labels(model, model.transform(u))
    known = F.col("predicted").isin(*codes.DOCUMENT_CATEGORIES)
    return scored.select("batch_id", "file_index",
                         F.when(known, F.col("predicted")).otherwise(F.lit("other")).alias("predicted"),
                         "confidence")


# ------------------------------------------------------------ late payment risk

def invoice_features(books: Books) -> DataFrame:
    """Invoice rows with numeric features and, where known, whether settlement came late.

    The ledger's status after applying the payment log decides: an invoice
    that the log settles is history, labelled late when its last valid
    payment came after the due date; invoices still open or partial after
    the log are the ones to score. The client's late share is taken from the
    client's other labelled training invoices.
    """
    r = books.receivables.filter(F.col("due_date").isNotNull())
    after = (apply_payments(books.payables, r, books.payments).filter(F.col("side") == "receivable")
             .select(F.col("id").alias("_aid"), F.col("status").alias("status_after"),
                     F.col("balance").alias("balance_after")))
    last = (P.valid_payments(books.payments).filter(F.col("receivable_id").isNotNull())
            .groupBy(F.col("receivable_id").alias("_rid")).agg(F.max("paid_on").alias("last_paid_on")))
    j = (r.join(after, r["id"] == after["_aid"], "inner")
          .join(last, r["id"] == last["_rid"], "left"))
    labelled = (F.col("status_after") == "settled") & F.col("last_paid_on").isNotNull()
    j = j.withColumn("label", F.when(labelled, (F.col("last_paid_on") > F.col("due_date")).cast("double")))
    # Client history comes from training rows only; a training row leaves
    # itself out, so no row sees its own label and the hold-out stays unseen.
    train = F.col("label").isNotNull() & ~_is_holdout()
    client = (j.filter(train).groupBy(F.col("client_id").alias("_cid"))
               .agg(F.sum("label").alias("_late"), F.count(F.lit(1)).alias("_n")))
    j = j.join(client, j["client_id"] == client["_cid"], "left")
    own = F.when(train, F.col("label")).otherwise(F.lit(0.0))
    seen = F.coalesce(F.col("_n"), F.lit(0)) - F.when(train, F.lit(1)).otherwise(F.lit(0))
    share = F.when(seen > 0, (F.coalesce(F.col("_late"), F.lit(0.0)) - own) / seen).otherwise(F.lit(0.5))
    return j.select(
        "id", "client_id", "due_date", F.col("status_after").alias("status"), "balance_after", "label",
        F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.datediff("due_date", "invoice_date").cast("double").alias("terms_days"),
        (F.coalesce(F.col("invoice_type"), F.lit("client")) == "visa").cast("double").alias("is_visa"),
        share.cast("double").alias("client_late_share"),
        F.log1p(seen.cast("double")).alias("client_history"),
        F.month("due_date").cast("double").alias("due_month"))


RISK_FEATURES = ["log_amount", "terms_days", "is_visa", "client_late_share", "client_history", "due_month"]


def late_payment_risk_model(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Score open invoices by the probability of late payment; returns (scores, hold-out quality).

    Trained by logistic regression on invoices the payment log settles;
    invoices whose id ends in 'f' are held out to measure the area under the
    ROC curve. An open invoice past its due date is late already: its
    probability is 1.
    """
    # Training iterates over the labelled rows; a checkpoint keeps the joins
    # that build the features from being recomputed by every pass.
    checkpoint_root(books.spark)
    feats = invoice_features(books).checkpoint()
    labelled = feats.filter(F.col("label").isNotNull())
    hold = _is_holdout()
    n = labelled.agg(*[F.count_if(h & (F.col("label") == v)).alias(f"{name}{int(v)}")
                       for name, h in (("train", ~hold), ("hold", hold)) for v in (0.0, 1.0)]).first()
    open_rows = feats.filter(F.col("status").isin("open", "partial"))
    if min(n.train0, n.train1) == 0:
        # One class only (or no history): the late share seen so far is the best estimate.
        share = n.train1 / (n.train0 + n.train1) if n.train0 + n.train1 else None
        quality = books.spark.createDataFrame([(None,)], "holdout_auc double")
        scored, p = open_rows, F.lit(share).cast("double")
    else:
        assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="keep")
        lr = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
        model = saved_model(Pipeline(stages=[assembler, lr]).fit(labelled.filter(~hold)))
        auc = None
        if min(n.hold0, n.hold1) > 0:
            auc = float(BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
                model.transform(labelled.filter(hold))))
        quality = books.spark.createDataFrame([(auc,)], "holdout_auc double")
        scored, p = model.transform(open_rows), vector_to_array("probability")[1].cast("double")
    overdue = F.col("due_date") < C.as_date(as_of)
    p = F.when(overdue, F.lit(1.0)).otherwise(p)
    band = (F.when(p.isNull(), F.lit(None).cast("string")).when(p >= 0.66, F.lit("high"))
            .when(p >= 0.33, F.lit("medium")).otherwise(F.lit("low")))
    scores = scored.select("id", "client_id", "due_date", F.col("balance_after").alias("balance"),
                           overdue.alias("overdue"), p.alias("late_probability"), band.alias("risk_band"))
    return scores, quality
