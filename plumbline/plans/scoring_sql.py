"""DuckDB reference queries for the jobs that score with a saved model."""

from plumbline.housing import UNLABELLED_CSV_SCHEMA
from plumbline.plans.inputs_sql import (
    REQUESTS_CTE,
    build_cleaning_query,
    build_prediction_ctes,
)
from plumbline.plans.loading_sql import build_csv_record_ctes

PREDICT_SAVED_MODEL = f"""WITH RECURSIVE {REQUESTS_CTE}, {build_prediction_ctes("requests")}
SELECT request_id, block_id, model_id, model_type, prediction FROM predicted"""

PREDICT_CSV = f"""WITH RECURSIVE {build_csv_record_ctes("new_csv_lines", UNLABELLED_CSV_SCHEMA.names)},
{build_prediction_ctes("(FROM records WHERE sound)")}
SELECT line_id, file_name, line_no, prediction FROM predicted"""

BACKTEST_PREDICTIONS = f"""WITH RECURSIVE {REQUESTS_CTE}, {build_prediction_ctes("requests")},
surveys AS (FROM ({build_cleaning_query("block_updates")}) WHERE median_house_value <= 500000)
SELECT DISTINCT ON (request_id) request_id, r.block_id, model_id, prediction, update_id,
    median_house_value AS actual, prediction - actual AS residual
FROM predicted r LEFT JOIN surveys s ON s.block_id = r.block_id
    AND coalesce(surveyed_at, s.received_at) > coalesce(requested_at, r.received_at)
ORDER BY request_id, coalesce(surveyed_at, s.received_at), update_id DESC"""
