"""Aggregate expressions for evaluating predictions. All support map-side partial aggregation."""

from __future__ import annotations


def clamp_correlation(correlation: str) -> str:
    """Clamp a correlation to [-1, 1] to absorb rounding error; return null if it overflowed."""
    return f"nanvl(sign({correlation}) * least(abs({correlation}), 1D), NULL)"


def pearson(a: str, b: str) -> str:
    """Return the Pearson correlation of two non-null expressions, or null if either is constant."""
    ratio = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    non_constant = f"min({a}) < max({a}) AND min({b}) < max({b})"
    return f"IF({non_constant}, {clamp_correlation(ratio)}, NULL)"


def regression_metrics(label: str, prediction: str) -> dict[str, str]:
    """Return all single-pass regression metrics by name. Variances are population variances."""
    error = f"({label} - {prediction})"
    mse = f"avg({error} * {error})"
    variance = f"IF(min({label}) < max({label}), var_pop({label}), 0D)"
    non_negative = f"({label} >= 0 AND {prediction} >= 0)"
    msle = (
        f"avg(IF({non_negative}, pow(log1p({label}) - log1p({prediction}), 2), NULL))"
    )
    return {
        "n": "count(*)",
        "mean_label": f"avg({label})",
        "label_variance": variance,
        "mean_prediction": f"avg({prediction})",
        "mean_error": f"avg({error})",
        "max_error": f"max(abs({error}))",
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        # The error variance can only exceed the MSE through floating-point rounding.
        "explained_variance": f"1 - try_divide(least(var_pop({error}), {mse}), {variance})",
        "r2": f"1 - try_divide({mse}, {variance})",
        "pearson_r": pearson(label, prediction),
        "n_used": f"count_if({non_negative})",
        "n_negative": f"count_if(NOT {non_negative})",
        "msle": msle,
        "rmsle": f"sqrt({msle})",
    }
