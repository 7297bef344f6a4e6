"""Attribute transit delays to distribution centers and carriers by fitting both effects jointly.

The model is ``transit = mean + center effect + carrier effect`` with a ridge penalty on all effects. It only
needs a count and a sum per center and carrier pair. Given the carrier effects, each center effect has a
closed-form solution; substituting it leaves one linear equation per carrier.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from lotline.operators.frames import union_by_name
from lotline.operators.joins import join_lookup
from lotline.plans.tables import Source, open_tables
from lotline.session import materialize

_TOLERANCE = 1e-12


def transit_delay_attribution(
    spark: SparkSession, source: Source, penalty: float = 10.0
) -> DataFrame:
    """Return mean transit days for each center and carrier, both raw and adjusted for the other factor.

    Carrier effects are solved with the conjugate gradient method, keeping all vectors in DataFrames.
    """
    valid_df = (
        open_tables(spark, source)["fact_shipment"]
        .filter("transit_days >= 0")
        .dropna(subset=["dc_id", "carrier"])
    )
    pair_stats = materialize(
        valid_df.groupBy("dc_id", "carrier").agg(
            count("*").alias("shipments"), F.sum("transit_days").alias("days")
        )
    )
    mean_days = (
        pair_stats.agg(try_divide(F.sum("days"), F.sum("shipments"))).first()[0] or 0.0
    )

    excess_days = col("days") - mean_days * col("shipments")
    weight = F.sum("shipments") + penalty
    center_stats = pair_stats.groupBy("dc_id").agg(
        weight.alias("center_weight"),
        (F.sum(excess_days) / weight).alias("center_excess"),
    )
    weighted_pairs = join_lookup(pair_stats, center_stats, "dc_id")
    equations = weighted_pairs.groupBy("carrier").agg(
        weight.alias("weight"),
        F.sum(excess_days - col("shipments") * col("center_excess")).alias("target"),
    )
    fitted = join_lookup(
        pair_stats, _solve_conjugate_gradient(equations, weighted_pairs), "carrier"
    )

    def summarize_factor(factor: str, key: str, effect: Column) -> DataFrame:
        return fitted.groupBy(
            lit(factor).alias("factor"), col(key).alias("member")
        ).agg(
            F.sum("shipments").alias("shipments_total"),
            (F.sum("days") / F.sum("shipments")).alias("raw_transit_days"),
            (mean_days + effect).alias("adjusted_transit_days"),
        )

    center_effect = F.sum(excess_days - col("shipments") * col("effect")) / weight
    return union_by_name(
        [
            summarize_factor("center", "dc_id", center_effect),
            summarize_factor("carrier", "carrier", F.max("effect")),
        ]
    )


def _solve_conjugate_gradient(
    equations: DataFrame, weighted_pairs: DataFrame
) -> DataFrame:
    """Solve for carrier effects using matrix-free conjugate gradient, preconditioned by carrier weight."""
    weighted_pairs = materialize(
        weighted_pairs.select("dc_id", "carrier", "shipments", "center_weight")
    )
    weight, residual, direction, matvec = map(
        col, ("weight", "residual", "direction", "response")
    )
    error_expr = F.sum(residual * residual / weight)
    state = materialize(equations.withColumnRenamed("target", "residual"))
    state = state.withColumns({"effect": lit(0.0), "direction": residual / weight})
    error = initial_error = state.agg(error_expr).first()[0] or 0.0
    while error > initial_error * _TOLERANCE**2:
        state = materialize(_with_matrix_vector_product(state, weighted_pairs))
        step_size = error / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates)
        previous_error = error
        error = state.agg(error_expr).first()[0]
        state = state.withColumn(
            "direction", residual / weight + error / previous_error * direction
        ).drop("response")
    return state.select("carrier", "effect")


def _with_matrix_vector_product(
    state: DataFrame, weighted_pairs: DataFrame
) -> DataFrame:
    """Multiply ``direction`` by the system matrix, aggregating first by center and then by carrier."""
    shipments = col("shipments")
    center_sums = (
        join_lookup(weighted_pairs, state.select("carrier", "direction"), "carrier")
        .groupBy("dc_id")
        .agg(
            F.sum(shipments * col("direction") / col("center_weight")).alias("absorbed")
        )
    )
    carrier_sums = (
        join_lookup(weighted_pairs, center_sums, "dc_id")
        .groupBy("carrier")
        .agg(F.sum(shipments * col("absorbed")).alias("absorbed"))
    )
    matvec = col("weight") * col("direction") - col("absorbed")
    return state.join(carrier_sums, "carrier").select(
        *state.columns, matvec.alias("response")
    )
