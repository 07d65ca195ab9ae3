"""DuckDB reference queries for the splitting jobs."""

from plumbline.plans.inputs_sql import BLOCKS_CTE, INCOME_CATEGORY_EXPR, SPLIT_CTES

BIN_INCOME = f"""WITH {BLOCKS_CTE}
SELECT block_id, median_income, {INCOME_CATEGORY_EXPR} AS income_cat FROM blocks"""

STRATIFIED_SPLIT = f"WITH {SPLIT_CTES} SELECT block_id, stratum, is_test FROM sides"

SPLIT_BALANCE = f"""WITH {SPLIT_CTES},
segments AS (
    SELECT 'stratum' AS dimension, stratum::VARCHAR AS segment, is_test FROM sides
    UNION ALL
    SELECT 'ocean_proximity', ocean_proximity, is_test FROM sides WHERE ocean_proximity IS NOT NULL
)
SELECT dimension, segment, count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test,
    n_train / (SELECT nullif(count(*), 0) FROM train) AS train_share,
    n_test / (SELECT nullif(count(*), 0) FROM sides WHERE is_test) AS test_share
FROM segments GROUP BY dimension, segment"""

KFOLD_ASSIGN = f"""WITH {SPLIT_CTES}
SELECT block_id, (('0x' || digest[:8])::BIGINT % 5)::INTEGER AS fold FROM train"""
