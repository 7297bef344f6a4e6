"""Predict a shipment's temperature excursion risk and transit time at dispatch.

Both models are ridge-penalized linear models on categorical features. Every category seen in training has its own
coefficient; null and unseen values share an extra one. Shipments with identical features are aggregated into one
weighted row before fitting, which gives the same model from a training set that barely grows with shipment volume.
"""

from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, month, when

from lotline.functions.business import total
from lotline.functions.parsing import normalize_name
from lotline.gold.star import Tables
from lotline.gold.summaries import with_product_id
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.session import materialize, make_scratch_folder

SCORING_START = date(2026, 1, 1)


def with_route(tables: Tables) -> DataFrame:
    """Return shipments with a normalized ``carrier``, the ship ``month`` and a ``route`` distance category."""

    def select_locations(table: str, key: str, prefix: str) -> DataFrame:
        return tables[table].select(
            key,
            *(
                normalize_name(col(column)).alias(f"{prefix}_{column}")
                for column in ("country", "region")
            ),
        )

    df = join_lookup(
        tables["fact_shipment"],
        select_locations("dim_site", "site_id", "to"),
        "site_id",
    )
    df = join_lookup(
        df, select_locations("dim_distribution_center", "dc_id", "from"), "dc_id"
    )
    route = (
        when(col("from_country") == col("to_country"), "domestic")
        .when(col("from_region") == col("to_region"), "regional")
        .when(col("from_region") != col("to_region"), "long haul")
        .otherwise("unknown")
    )
    carrier = coalesce(normalize_name(col("carrier")), lit("unknown"))
    return df.withColumns(
        {"carrier": carrier, "route": route, "month": month("ship_date").cast("string")}
    )


def excursion_risk(
    spark: SparkSession,
    source: Source,
    scoring_start: date = SCORING_START,
    penalty: float = 2.0,
) -> DataFrame:
    """Train on shipments before ``scoring_start`` and predict excursion probability for those on or after it.

    The features are the carrier, the route, the month and the product's dosage form.
    """
    tables = open_tables(spark, source)
    features = ["carrier", "route", "month", "dosage_form"]
    dosage_forms = tables["dim_product"].select(
        "product_id", normalize_name(col("dosage_form")).alias("dosage_form")
    )
    df = join_lookup(
        with_product_id(with_route(tables), tables["fact_batch_release"]),
        dosage_forms,
        "product_id",
    )
    df = df.fillna("unknown", ["dosage_form"]).withColumnRenamed(
        "temperature_excursion_flag", "had_excursion"
    )
    history_df, scoring_df = _split_by_ship_date(
        df.select("shipment_id", "ship_date", "had_excursion", *features), scoring_start
    )

    label = col("had_excursion").cast("double").alias("label")
    train_df = materialize(history_df.dropna().groupBy(*features, label).count())
    shipment_count, excursion_count = train_df.agg(
        total("count"), total(col("count") * col("label"))
    ).first()
    if excursion_count in (0, shipment_count):
        return scoring_df.select(
            "shipment_id",
            "had_excursion",
            lit((excursion_count + 1) / (shipment_count + 2)).alias("risk"),
        )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=penalty / shipment_count,
        standardization=False,
        tol=1e-5,
    )
    predictions = _fit_and_score(estimator, features, train_df, scoring_df)
    return predictions.select(
        "shipment_id", "had_excursion", vector_to_array("probability")[1].alias("risk")
    )


def transit_days(
    spark: SparkSession,
    source: Source,
    scoring_start: date = SCORING_START,
    penalty: float = 10.0,
) -> DataFrame:
    """Train on shipments before ``scoring_start`` and predict transit days for those on or after it.

    The features are the carrier, the route and the origin distribution center.
    """
    features = ["carrier", "route", "dc_id"]
    df = with_route(open_tables(spark, source)).select(
        "shipment_id", "ship_date", "transit_days", *features
    )
    history_df, scoring_df = _split_by_ship_date(df, scoring_start)

    valid_df = history_df.filter("transit_days >= 0")
    train_df = materialize(
        valid_df.groupBy(*features).agg(
            count("*").alias("count"), avg("transit_days").alias("label")
        )
    )
    shipment_count, min_days, max_days = train_df.agg(
        total("count"), F.min("label"), F.max("label")
    ).first()
    if min_days == max_days:
        return scoring_df.select(
            "shipment_id", "transit_days", lit(min_days or 0.0).alias("predicted_days")
        )
    estimator = LinearRegression(
        weightCol="count",
        regParam=penalty / shipment_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-5,
    )
    predictions = _fit_and_score(estimator, features, train_df, scoring_df)
    return predictions.select(
        "shipment_id",
        "transit_days",
        greatest("prediction", lit(0.0)).alias("predicted_days"),
    )


def _split_by_ship_date(
    df: DataFrame, scoring_start: date
) -> tuple[DataFrame, DataFrame]:
    df = materialize(df)
    return df.filter(col("ship_date") < scoring_start), df.filter(
        col("ship_date") >= scoring_start
    )


def _fit_and_score(
    estimator: Estimator,
    features: list[str],
    train_df: DataFrame,
    scoring_df: DataFrame,
) -> DataFrame:
    """Fit on ``train_df`` and score ``scoring_df``.

    The model is saved and reloaded because a freshly fitted one references the session and cannot be sent to tasks.
    """
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in features] for suffix in ("number", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=features,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
    ]
    encoder = Pipeline(stages=stages).fit(train_df)
    model = estimator.fit(encoder.transform(train_df))
    path = f"{make_scratch_folder(scoring_df.sparkSession)}/model"
    model.save(path)
    return type(model).load(path).transform(encoder.transform(scoring_df))
