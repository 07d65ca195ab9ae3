"""DuckDB reference queries for the jobs that evaluate saved models."""

from plumbline.plans.inputs_sql import (
    BLOCKS_CTE,
    COMPLETE_MODELS_QUERY,
    ERROR_METRIC_EXPRS,
    build_prediction_ctes,
)

WORST_RESIDUALS = f"""WITH RECURSIVE {BLOCKS_CTE}, {build_prediction_ctes("blocks")}
SELECT county_code,
    row_number() OVER (
        PARTITION BY county_code
        ORDER BY round(abs(prediction - median_house_value), 4) DESC, block_id
    )::INTEGER AS rank,
    block_id, median_house_value AS actual, prediction, prediction - actual AS residual
FROM predicted WHERE county_code IS NOT NULL QUALIFY rank <= 10"""

COMPARE_SAVED_MODELS = f"""WITH RECURSIVE {BLOCKS_CTE}, {build_prediction_ctes("blocks", COMPLETE_MODELS_QUERY)},
errors AS (
    SELECT model_id, count(*) AS n, {ERROR_METRIC_EXPRS},
        row_number() OVER (ORDER BY rmse, model_id)::INTEGER AS rank
    FROM predicted GROUP BY model_id
)
SELECT model_id, model_type, training_date, features IS NOT NULL AS loaded, n, rmse, mae, r2, rank
FROM saved_models LEFT JOIN errors USING (model_id)"""
