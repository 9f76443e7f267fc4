"""Models that predict a missing product line or price from a material's description.

Materials whose number ends in 0 or 5 are held out as a test set, so every run can be evaluated.
Both models train on all other labelled rows, using the full vocabulary.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, when

from matwarden.functions.conditions import first_match
from matwarden.functions.numbers import is_valid_price
from matwarden.functions.text import word_set
from matwarden.operators.naive_bayes import classify_terms
from matwarden.plans.inputs import read_first_prices, read_majority_lines
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source

# Feature hashing keeps the model size fixed, regardless of the vocabulary size.
_NUM_HASH_FEATURES = 1 << 18
# L2 regularization strength, equivalent to this many extra rows in which a term has no effect.
_PRIOR_ROWS = 3.0


def predict_product_line(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each material's product line from its description, with a confidence score.

    The model is a naive Bayes classifier over the description's words.
    """
    descriptions = read_first_prices(spark, source, "description").dropna()
    materials = materialize(
        descriptions.join(
            read_majority_lines(spark, source), "material", "left"
        ).select(
            "material",
            _split("product_line"),
            col("product_line").alias("known_line"),
            word_set(col("description")).alias("terms"),
        )
    )
    train = materials.filter("split = 'train'").selectExpr(
        "terms", "known_line AS label"
    )
    return classify_terms(materials, train).selectExpr(
        "material", "split", "known_line", "label AS predicted_line", "confidence"
    )


def estimate_missing_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each material's price in its own currency, to impute missing or invalid prices.

    The model is a ridge regression on the log of the amount, so each word, the product line and
    the currency have a multiplicative effect on the price.
    """
    first_prices = read_first_prices(spark, source, "description", "amount", "currency")
    complete_records = first_prices.dropna(subset=["description", "currency"])
    # These terms contain a space, so they cannot collide with description tokens.
    categorical_terms = expr(
        "array('currency ' || currency, 'line ' || coalesce(product_line, ''))"
    )
    materials = materialize(
        complete_records.join(read_majority_lines(spark, source), "material", "left")
        .withColumn("known_amount", when(is_valid_price("amount"), col("amount")))
        .select(
            "material",
            "currency",
            _split("known_amount"),
            "known_amount",
            concat(word_set(col("description")), categorical_terms).alias("terms"),
        )
    )
    train = materials.filter("split = 'train'").selectExpr(
        "terms", "ln(known_amount) AS label"
    )
    if not (train_count := train.count()):
        return materials.selectExpr(
            "* EXCEPT (terms)", "double(NULL) AS predicted_amount"
        )
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    regression = LinearRegression(
        regParam=_PRIOR_ROWS / train_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-3,
    )
    model = regression.fit(hasher.transform(train))
    return model.transform(hasher.transform(materials)).selectExpr(
        "material",
        "currency",
        "split",
        "known_amount",
        "exp(greatest(least(prediction, 700), -700)) AS predicted_amount",
    )


def _split(label_column: str) -> Column:
    conditions = {
        "unlabelled": f"{label_column} IS NULL",
        "test": "right(material, 1) IN ('0', '5')",
    }
    return first_match(conditions, otherwise="train").alias("split")
