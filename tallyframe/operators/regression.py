"""Single-pass correlation and least squares regression for any number of groups.

Each task aggregates its rows into means and centred sums of products, which are numerically stable
and can be merged across tasks. The fits are then solved as column expressions on one row per group.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.values import ColumnOrName, as_column, clip

MIN_P_VALUE = 1e-300

# A feature is treated as collinear if the preceding features leave less than this fraction of its
# variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def linear_fit(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit a linear regression of `y` on `x` over complete pairs, with Pearson's correlation.

    Returns the keys, `n`, `r`, `p_value` (two-sided), `slope`, `intercept` and `slope_stderr`. With
    fewer than two distinct x values, all statistics except `n` are null. A constant y has slope 0
    and a null correlation. The p-value and standard error require at least three pairs.
    """
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    pairs_df = df.select(
        *keys, F.when(y.isNotNull(), x).alias("x"), F.when(x.isNotNull(), y).alias("y")
    )
    moments_df = pairs_df.groupBy(*keys).agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        _centred_product_sum("x", "x").alias("xx"),
        _centred_product_sum("x", "y").alias("xy"),
        _centred_product_sum("y", "y").alias("yy"),
    )
    sxx = F.col("xx")
    sxy = F.col("xy")
    syy = F.col("yy")
    r = F.col("r")
    slope = F.try_divide(sxy, sxx)
    dof = F.when(F.col("n") > 2, F.col("n") - 2)
    residual_ss = clip(syy - slope * sxy, 0.0, syy)
    correlation = clip(F.try_divide(sxy, F.sqrt(sxx * syy)), -1.0, 1.0)
    return moments_df.withColumn("r", correlation).select(
        *keys,
        "n",
        "r",
        _correlation_p_value(r, dof).alias("p_value"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.sqrt(F.try_divide(residual_ss, sxx * dof)).alias("slope_stderr"),
    )


def fitted_line(
    fit_df: DataFrame, x_min: float, x_max: float, num_points: int
) -> DataFrame:
    """Evaluate each `linear_fit` row on a uniform, inclusive grid. Adds `point_no`, `x` and `y`."""
    if num_points < 2:
        raise ValueError(f"a line needs at least two points, got {num_points}")
    x = x_min + (x_max - x_min) * F.col("point_no") / (num_points - 1)
    grid_df = fit_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    return grid_df.withColumns({"x": x, "y": F.col("slope") * x + F.col("intercept")})


def correlation_matrix(
    df: DataFrame, variables: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `r` and `p_value` for each pair of variables, using pairwise-complete rows."""
    pairs = [
        F.struct(
            F.lit(x_col).alias("variable_x"),
            F.lit(y_col).alias("variable_y"),
            F.col(x_col).cast("double").alias("_x"),
            F.col(y_col).cast("double").alias("_y"),
        )
        for x_col, y_col in combinations(variables, 2)
    ]
    pair_keys = [*keys, "variable_x", "variable_y"]
    fit_df = linear_fit(
        df.select(*keys, F.inline(F.array(*pairs))), "_x", "_y", pair_keys
    )
    return fit_df.select(*pair_keys, "n", "r", "p_value")


def least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    keys: Sequence[str] = (),
    strata: Sequence[str] = (),
) -> DataFrame:
    """Fit an OLS regression of `target` on a few features and an intercept, over complete rows.

    Returns the keys, `n`, `intercept`, `<feature>_coef` for each feature, and `r_squared`. All
    statistics except `n` are null if the fit is not unique. With `strata`, each stratum has its own
    fixed effect, so `intercept` is null and `r_squared` refers to the within-stratum variance. Any
    number of strata is supported, because they are absorbed by centring rather than dummy-encoded.
    """
    columns = [*features, target]
    upper_triangle = list(combinations_with_replacement(range(len(columns)), 2))
    numeric_df = df.select(
        *keys, *strata, *[F.col(name).cast("double") for name in columns]
    )
    moments_df = (
        numeric_df.dropna(subset=columns)
        .groupBy(*keys, *strata)
        .agg(
            F.count("*").alias("n"),
            *[F.avg(name).alias(name) for name in columns],
            *[
                _centred_product_sum(columns[i], columns[j]).alias(
                    _matrix_cell_name(i, j)
                )
                for i, j in upper_triangle
            ],
        )
    )
    if strata:
        moments_df = moments_df.groupBy(*keys).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
            *[F.lit(None).cast("double").alias(name) for name in columns],
            *[
                F.sum(_matrix_cell_name(i, j)).alias(_matrix_cell_name(i, j))
                for i, j in upper_triangle
            ],
        )
    solution_df = _solve_normal_equations(moments_df, features)
    explained_mean = sum(F.col(f"{name}_coef") * F.col(name) for name in features)
    return solution_df.select(
        *keys,
        "n",
        (F.col(target) - explained_mean).alias("intercept"),
        *[f"{name}_coef" for name in features],
        "r_squared",
    )


def _solve_normal_equations(
    moments_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Solve by Gaussian elimination on the upper triangle, with the target in the last column."""
    target_idx = len(features)
    matrix_df = moments_df.withColumns(
        {
            f"_variance_{i}": F.col(_matrix_cell_name(i, i))
            for i in range(target_idx + 1)
        }
    )
    for step in range(target_idx):
        diagonal = F.col(_matrix_cell_name(step, step))
        pivot = F.when(
            diagonal > F.col(f"_variance_{step}") * COLLINEARITY_TOLERANCE, diagonal
        )
        matrix_df = matrix_df.withColumns(
            {
                _matrix_cell_name(i, j): F.col(_matrix_cell_name(i, j))
                - F.col(_matrix_cell_name(step, i))
                * F.col(_matrix_cell_name(step, j))
                / pivot
                for i, j in combinations_with_replacement(
                    range(step + 1, target_idx + 1), 2
                )
            }
        )
    # A pivot that fails the collinearity check is null, which propagates to all later cells.
    residual_ss = F.col(_matrix_cell_name(target_idx, target_idx))
    for i in reversed(range(target_idx)):
        solved_terms = sum(
            F.col(_matrix_cell_name(i, j)) * F.col(f"{features[j]}_coef")
            for j in range(i + 1, target_idx)
        )
        coefficient = F.try_divide(
            F.col(_matrix_cell_name(i, target_idx)) - solved_terms,
            F.col(_matrix_cell_name(i, i)),
        )
        matrix_df = matrix_df.withColumn(
            f"{features[i]}_coef", F.when(residual_ss.isNotNull(), coefficient)
        )
    unexplained_fraction = F.try_divide(residual_ss, F.col(f"_variance_{target_idx}"))
    return matrix_df.withColumn("r_squared", 1 - clip(unexplained_fraction, 0.0, 1.0))


def _matrix_cell_name(row: int, column: int) -> str:
    return f"_products_{row}_{column}"


def _centred_product_sum(x_col: str, y_col: str) -> Column:
    """Return the centred sum of products of two columns.

    Forced to 0 if either column is constant, since merging partial aggregates can introduce
    rounding error.
    """
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    return F.when(both_vary, F.regr_sxy(x_col, y_col)).otherwise(0.0)


def _correlation_p_value(r: Column, dof: Column) -> Column:
    """Compute the two-sided Student's t p-value using the more numerically stable beta form."""
    r_squared, half = r * r, F.lit(0.5)
    p_value = F.when(
        r_squared * dof < 1, 1 - _regularized_beta(r_squared, half, dof / 2)
    ).otherwise(_regularized_beta((1 - r) * (1 + r), dof / 2, half))
    return F.when(
        r.isNotNull() & dof.isNotNull(),
        F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value),
    )


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Call `regularizedBeta` from the bundled Commons Math, as Spark SQL has no equivalent."""
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.reflect(*method, x, a, b).cast("double")
