"""Material price prediction, vendor recommendation and demand forecasting."""

from datetime import date
from itertools import accumulate
from math import sqrt

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, day, exprs, sum_or_zero
from sitebook.functions.text import trim_and_lower
from sitebook.operators.joins import lookup_join
from sitebook.operators.regression import fit_and_predict
from sitebook.sources.database import Database
from sitebook.sources.scratch import materialize, materialize_with_metrics

DEFAULT_CUT_OFF = date(2024, 7, 1)

# Candidate weights for the prior (a vendor's global share of a kind), as purchase pseudo-counts.
GLOBAL_PRIOR_WEIGHTS = (2, 8, 32, 128)

# Minimum number of months with purchases required to forecast a series.
MIN_MONTHS = 12


def predict_material_price(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict the price of each purchase dated on or after `cut_off`.

    Log unit price is modelled as an intercept per unit, kind and vendor, plus terms for
    inflation and bulk discount.
    """
    group_cols = ["unit", "kind", "vendor"]
    purchases = (
        Database(spark, data_dir)
        .records("material", *group_cols, "quantity", "price", "ordered_on")
        .where("price > 0 AND quantity > 0")
        .selectExpr(
            "material_id",
            "price",
            "quantity",
            "ordered_on",
            *(f"{_normalize_category(column)} AS {column}" for column in group_cols),
            "ln(price) - ln(quantity) AS log_unit_price",
            "ln(quantity) AS log_quantity",
            f"datediff(ordered_on, {day(cut_off)}) / 365.25D AS years",
        )
    )
    predictions = fit_and_predict(
        purchases.where(f"ordered_on < {day(cut_off)}"),
        purchases.where(f"ordered_on >= {day(cut_off)}"),
        target="log_unit_price",
        features=["log_quantity", "years"],
        groups=group_cols,
    )
    price_expr = "round(exp(prediction) * quantity, 2)"
    return predictions.selectExpr(
        "material_id",
        "price",
        f"IF({price_expr} = 0, 0.01D, {price_expr}) AS predicted_price",
    )


def suggest_vendors(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict the vendor of each purchase that has none or is not dated before `cut_off`.

    If holdout validation shows that vendors are regional, predict the most frequent vendor for the
    material kind in the site's city, smoothing sparse counts with global shares. Otherwise, fall
    back to the most frequent vendor for the raw kind, then for the normalized kind, then overall.
    """
    db = Database(spark, data_dir)
    materials = db.records("material", "order_id", "kind", "vendor", "ordered_on")
    sites = db["job_order"].selectExpr(
        "order_id", f"{_normalize_category('city')} AS city"
    )

    def select_purchases(condition: str) -> DataFrame:
        return lookup_join(materials.where(condition), sites, "order_id").selectExpr(
            "material_id",
            "vendor",
            "struct(kind) AS spelling",
            f"{_normalize_category('kind')} AS kind",
            "coalesce(city, '') AS city",
        )

    train_filter = f"ordered_on < {day(cut_off)} AND vendor != ''"
    train_counts = materialize(
        select_purchases(train_filter)
        .groupBy("spelling", "kind", "city", "vendor")
        .agg(
            *exprs(
                "count(*) AS count",
                "count_if(pmod(xxhash64(material_id), 4) = 0) AS held",
            )
        )
    )
    by_kind = train_counts.groupBy("kind", "vendor").agg(
        *exprs("sum(count) AS supplied")
    )
    kind_stats = by_kind.groupBy("kind").agg(
        *exprs(
            "sum(supplied) AS bought",
            "max(supplied) / sum(supplied) AS top_share",
            f"{_best_vendor_expr('supplied')} AS for_kind",
        )
    )
    shares = lookup_join(by_kind, kind_stats, "kind").selectExpr(
        "*", "supplied / bought AS share"
    )
    sum_exprs = exprs("sum(count) AS count", "sum(held) AS held")
    by_city = train_counts.groupBy("kind", "city", "vendor").agg(*sum_exprs)
    by_city = materialize(lookup_join(by_city, shares, ["kind", "vendor"]))
    spelling_vendors, baseline_metrics = materialize_with_metrics(
        train_counts.groupBy("spelling", "vendor")
        .agg(*sum_exprs)
        .groupBy("spelling")
        .agg(
            *exprs(
                f"{_best_vendor_expr('count')} AS for_spelling",
                f"{_best_vendor_expr('count', 'held')} AS hits",
            )
        ),
        hits="coalesce(sum(hits), 0)",
    )
    weight = _select_prior_weight(by_city, baseline_metrics["hits"])
    city_vendor_expr = (
        _best_city_vendor_expr("count", weight, "vendor") if weight else "STRING(NULL)"
    )
    city_vendors = by_city.groupBy("kind", "city").agg(
        *exprs(f"{city_vendor_expr} AS for_city")
    )
    vendor_totals = train_counts.groupBy("vendor").agg(*exprs("sum(count) AS supplied"))
    to_predict = lookup_join(
        select_purchases(f"({train_filter}) IS NOT TRUE"),
        city_vendors,
        ["kind", "city"],
    )
    prediction_expr = "coalesce(for_city, for_spelling, for_kind, for_any)"
    return (
        lookup_join(
            lookup_join(to_predict, spelling_vendors, "spelling"), kind_stats, "kind"
        )
        .withColumn(
            "for_any", vendor_totals.selectExpr(_best_vendor_expr("supplied")).scalar()
        )
        .selectExpr("material_id", "vendor", f"{prediction_expr} AS predicted_vendor")
    )


def _best_city_vendor_expr(count_expr: str, weight: int, value_col: str) -> str:
    """Build an aggregate expression that returns `value_col` for a city's top-scoring vendor.

    The result is null if the kind's global top vendor has no purchases there but scores higher.
    """
    score = f"{count_expr} + {weight} * share"
    return f"IF(max({score}) >= {weight} * max(top_share), {_best_vendor_expr(score, value_col)}, NULL)"


def _select_prior_weight(by_city: DataFrame, baseline_hits: int) -> int | None:
    """Select the prior weight that best predicts the 25% holdout (`held`) from the other rows.

    Returns None unless it significantly outperforms `baseline_hits`, the score without cities.
    """
    hit_exprs = (
        f"{_best_city_vendor_expr('count - held', w, 'held')} AS at_{w}"
        for w in GLOBAL_PRIOR_WEIGHTS
    )
    totals = (
        by_city.groupBy("kind", "city").agg(*exprs(*hit_exprs)).groupBy().sum().first()
    )
    best_hits, weight = max(zip((total or 0 for total in totals), GLOBAL_PRIOR_WEIGHTS))
    return (
        weight
        if best_hits - baseline_hits > 2 * sqrt(best_hits + baseline_hits)
        else None
    )


def forecast_material_demand(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2024, 10, 1),
    horizon: int = 3,
) -> DataFrame:
    """Forecast demand for `horizon` months from `cut_off` for each material with enough history.

    A single material's series is too noisy to estimate seasonality, so it is estimated from the
    company-wide monthly purchase count (activity). Each forecast is the month's expected activity
    times the material's quantity per unit of activity, measured over all months since its first
    purchase. `cut_off` is truncated to the start of its month.
    """
    # Months are offsets from the cut-off month, so -1 is the last month of training data.
    month_offset = f"12 * (year(ordered_on) - {cut_off.year}) + month(ordered_on) - {cut_off.month}"
    monthly = materialize(
        Database(spark, data_dir)
        .records("material", "kind", "unit", "quantity", "ordered_on")
        .where(f"quantity > 0 AND {all_not_null('kind', 'unit', 'ordered_on')}")
        .groupBy(*exprs("kind", "unit", f"{month_offset} AS month"))
        .agg(*exprs("sum(quantity) AS quantity", "count(*) AS purchases"))
    )
    history = monthly.where("month < 0")
    activity = dict(
        history.groupBy("month").sum("purchases").collect()
    )  # One row per month.
    months_desc = sorted({-1, *activity}, reverse=True)
    cumulative = zip(
        months_desc, accumulate(activity.get(month, 0) for month in months_desc)
    )
    activity_since = (
        f"map({', '.join(f'{month}, {total}L' for month, total in cumulative)})"
    )
    expected = ", ".join(
        f"{_expected_activity(activity, month)!r}D" for month in range(horizon)
    )
    forecasts = (
        history.groupBy("kind", "unit")
        .agg(
            *exprs(
                "count(*) AS months", "min(month) AS first", "sum(quantity) AS bought"
            )
        )
        .where(f"months >= {MIN_MONTHS}")
        .selectExpr(
            "kind",
            "unit",
            f"double(bought) / {activity_since}[first] AS intensity",
            f"posexplode(array({expected})) AS (month, activity)",
        )
    )
    return forecasts.join(monthly, ["kind", "unit", "month"], "left").selectExpr(
        "kind",
        "unit",
        f"add_months({day(cut_off.replace(day=1))}, month) AS demand_month",
        f"{sum_or_zero('quantity')} AS actual_quantity",
        "round(intensity * activity, 2) AS forecast_quantity",
    )


def _expected_activity(activity: dict[int, int], months_ahead: int) -> float:
    """Return the target calendar month's mean across all years, scaled to the last 12 months."""
    if not activity:
        return 0.0

    def mean(months: range) -> float:
        return sum(count for month, count in activity.items() if month in months) / len(
            months
        )

    history = range(-1, min(activity) - 1, -1)
    same_month = history[11 - months_ahead % 12 :: 12] or history
    return mean(same_month) * (mean(history[:12]) / mean(history) or 1)


def _normalize_category(column: str) -> str:
    """Build an expression that trims and lowercases a category, mapping null to an empty string."""
    return f"coalesce({trim_and_lower(column)}, '')"


def _best_vendor_expr(score: str, value_col: str = "vendor") -> str:
    """Build an aggregate returning `value_col` of the top-scoring vendor, breaking ties by name."""
    return f"min_by({value_col}, (-({score}), vendor))"
