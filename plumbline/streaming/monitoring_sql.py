"""DuckDB reference queries for the final output of the daily streaming aggregations."""

from plumbline.housing import NUMERIC_INPUTS
from plumbline.plans.inputs_sql import (
    ERROR_METRIC_EXPRS,
    REQUESTS_CTE,
    build_cleaning_query,
    build_prediction_ctes,
    build_unpivot_query,
)

STREAM_DAILY_PROFILE = f"""WITH {REQUESTS_CTE},
once AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT coalesce(requested_at, received_at)::DATE AS day, column_name, count(*) AS n_rows,
    count(*) - count(v) AS n_missing, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min_value, max(v) AS max_value
FROM ({build_unpivot_query("once", NUMERIC_INPUTS)}) GROUP BY day, column_name"""

STREAM_MODEL_METRICS = f"""WITH RECURSIVE once AS (
    SELECT DISTINCT ON (update_id) * FROM ({build_cleaning_query("block_updates")})
    WHERE median_house_value <= 500000
),
{build_prediction_ctes("once")}
SELECT coalesce(surveyed_at, received_at)::DATE AS day, count(*) AS n,
    avg(prediction - median_house_value) AS bias, {ERROR_METRIC_EXPRS}
FROM predicted GROUP BY day"""
