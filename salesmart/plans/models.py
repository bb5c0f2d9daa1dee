"""Learned models over the warehouse: customer segments and product ratings.

Both are Spark ML jobs.  Features are computed by DataFrame aggregates (one row
per customer or per product), materialised once, and the estimators run as
distributed passes over them: k-means|| seeding and Lloyd iterations for the
segments, L-BFGS over sparse one-hot features for the ratings.  Nothing larger
than the model itself (k centres, one weight per feature) reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lineage import materialize
from salesmart.operators.lookup import sized
from salesmart.plans.analytics import customer_rfm
from salesmart.plans.sales_view import customer_names
from salesmart.plans.warehouse import Warehouse

SEGMENTS = 4
SEED = 7
HELD_OUT_SHARE = 0.2
# Ridge strengths tried by cross-validation on the training fold.
REG_GRID = (0.01, 0.1, 1.0, 10.0)


def _signed_log(c: str):
    """log(1 + |x|) with the sign of x, so heavy right tails do not dominate a distance."""
    x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return F.signum(x) * F.log1p(F.abs(x))


def customer_segments(wh: Warehouse, k: int = SEGMENTS, seed: int = SEED, max_iter: int = 50) -> DataFrame:
    """Every customer with sales in one of ``k`` segments by recency, frequency and revenue.

    Features are recency in days, log order count and log revenue, each scaled
    to mean 0 and unit variance so that no unit dominates.  Segments are
    numbered 1..k by falling mean revenue (1 = most valuable); ``distance`` is
    the customer's distance to its segment centre in the scaled space.
    """
    rfm = customer_rfm(wh)
    features = rfm.select(
        "customer_sk",
        "recency_days",
        "orders_count",
        "total_revenue",
        F.col("recency_days").cast("double").alias("recency"),
        _signed_log("orders_count").alias("frequency"),
        _signed_log("total_revenue").alias("monetary"),
    )
    raw = VectorAssembler(inputCols=["recency", "frequency", "monetary"], outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    scaled = materialize(scaled.drop("raw"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)

    # Order clusters by mean revenue: k rows, so the relabelling map is tiny.
    means = assigned.groupBy("cluster").agg(F.avg(F.col("total_revenue").cast("double")).alias("mean_revenue"))
    order = sorted(means.collect(), key=lambda r: (-(r["mean_revenue"] or 0.0), r["cluster"]))
    label = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["cluster"]), F.lit(i + 1))])
    centres = model.clusterCenters()
    centre = F.create_map(
        *[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))]
    )
    point = vector_to_array("features")
    gap = F.zip_with(point, centre[F.col("cluster")], lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(gap, F.lit(0.0), lambda acc, v: acc + v))

    names = sized(customer_names(wh).select("customer_sk", "customer_email"), wh.rows.get("dim_customer"))
    return assigned.join(names, "customer_sk").select(
        "customer_sk",
        "customer_email",
        "recency_days",
        "orders_count",
        "total_revenue",
        label[F.col("cluster")].cast("int").alias("segment"),
        distance.alias("distance"),
    )


def product_features(wh: Warehouse) -> DataFrame:
    """One row per product: rating (the label), list price, reviews, category and brand."""
    category = wh.lookup("dim_product_category").select("category_sk", "product_category")
    return wh["dim_product"].join(category, "category_sk").select(
        "product_sk",
        "product_name",
        "product_category",
        "brand",
        F.col("list_price").cast("double").alias("list_price"),
        F.col("reviews_count").cast("double").alias("reviews_count"),
        F.col("rating").cast("double").alias("rating"),
    )


def _fold(share: float):
    """'held_out' for a fixed share of rated products, chosen by a hash of the product key.

    The hash keeps the split identical across reruns and recomputed partitions;
    every product stays in the output either way.
    """
    u = F.xxhash64("product_sk").bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") / F.lit(float(1 << 32))
    return (
        F.when(F.col("rating").isNull(), F.lit("unrated"))
        .when(u < F.lit(share), F.lit("held_out"))
        .otherwise(F.lit("train"))
    )


def rating_pipeline() -> Pipeline:
    """Imputed log price and log reviews, one-hot category and brand, then ridge regression."""
    text = ["product_category", "brand"]
    return Pipeline(
        stages=[
            Imputer(inputCols=["log_price", "log_reviews"], outputCols=["price_f", "reviews_f"], strategy="median"),
            StringIndexer(inputCols=text, outputCols=[f"{c}_ix" for c in text], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in text], outputCols=[f"{c}_vec" for c in text]),
            VectorAssembler(
                inputCols=["price_f", "reviews_f"] + [f"{c}_vec" for c in text], outputCol="features"
            ),
            LinearRegression(
                featuresCol="features", labelCol="rating", predictionCol="raw_prediction", maxIter=100
            ),
        ]
    )


def product_rating_model(
    wh: Warehouse, held_out_share: float = HELD_OUT_SHARE, reg_grid: tuple[float, ...] = REG_GRID, folds: int = 3
) -> DataFrame:
    """Predicted rating of every product from its price, category, brand and reviews.

    The model is fitted on the rated products outside the held-out fold, its
    ridge strength chosen by ``folds``-fold cross-validation among ``reg_grid``;
    ``fold`` tells train, held_out (rated, unseen by the fit, for measuring
    accuracy) and unrated (the products the prediction is for).  Predictions
    are clipped to the range of ratings seen in training.
    """
    products = product_features(wh).select(
        "*",
        F.log1p(F.col("list_price")).alias("log_price"),
        F.log1p(F.col("reviews_count")).alias("log_reviews"),
    )
    products = materialize(products.withColumn("fold", _fold(held_out_share)))
    train = products.where(F.col("fold") == "train")
    bounds = train.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    pipeline = rating_pipeline()
    ridge = pipeline.getStages()[-1]
    search = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(ridge.regParam, list(reg_grid)).build(),
        evaluator=RegressionEvaluator(labelCol="rating", predictionCol="raw_prediction", metricName="rmse"),
        numFolds=folds,
        seed=SEED,
    )
    model = search.fit(train).bestModel
    predicted = F.least(F.greatest(F.col("raw_prediction"), F.lit(bounds["lo"])), F.lit(bounds["hi"]))
    return model.transform(products).select(
        "product_sk",
        "product_name",
        "product_category",
        "brand",
        "list_price",
        "reviews_count",
        "rating",
        predicted.alias("predicted_rating"),
        "fold",
    )


def rating_accuracy(predictions: DataFrame) -> DataFrame:
    """Held-out root mean squared error of the model and of predicting the training mean."""
    train_mean = predictions.where(F.col("fold") == "train").agg(F.avg("rating")).first()[0]
    held = predictions.where(F.col("fold") == "held_out")
    return held.agg(
        F.count(F.lit(1)).alias("held_out_products"),
        F.sqrt(F.avg(F.pow(F.col("predicted_rating") - F.col("rating"), 2))).alias("model_rmse"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col("rating"), 2))).alias("mean_rmse"),
    )
