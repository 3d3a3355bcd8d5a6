"""Reference implementation of the retail study findings in pandas."""

from tallyframe.plans.retail import sql
from tests.helpers import sql_to_pandas
from tests.statistics import correlation_p_value


def expected_findings(data_dir):
    sales = sql_to_pandas(sql.RETAIL_FEATURES, data_dir)
    summary = sql_to_pandas(sql.RETAIL_CATEGORY_SUMMARY, data_dir)
    top_category = summary.nlargest(1, ["avg_margin", "total_revenue"]).iloc[0]
    pairs = sales[["discount_pct", "gross_margin_pct"]].dropna()
    tier_c_sales = sales[sales.abc_tier == "C"]
    correlation = pairs.discount_pct.corr(pairs.gross_margin_pct)
    return (
        len(sales),
        round(correlation, 3),
        round(correlation_p_value(correlation, len(pairs)), 4),
        top_category.category,
        round(100 * top_category.avg_margin, 1),
        len(tier_c_sales),
        tier_c_sales.product_id.nunique(),
        round(100 * sales.gross_margin_pct.mean(), 1),
    )
