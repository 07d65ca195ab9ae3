"""DuckDB reference queries for the final output of the streaming scoring jobs."""

from plumbline.plans.inputs_sql import REQUESTS_CTE, build_prediction_ctes

STREAM_PREDICT = f"""WITH RECURSIVE {REQUESTS_CTE},
{build_prediction_ctes("(SELECT DISTINCT ON (request_id) * FROM requests)")}
SELECT request_id, block_id, requested_at, model_id, prediction FROM predicted"""

STREAM_LATEST_PREDICTIONS = f"""WITH RECURSIVE {REQUESTS_CTE}, {build_prediction_ctes("requests")}
SELECT block_id, request_id, requested_at, prediction FROM predicted WHERE block_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY block_id ORDER BY requested_at DESC NULLS LAST, request_id DESC
) = 1"""
