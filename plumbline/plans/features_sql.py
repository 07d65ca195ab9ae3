"""DuckDB reference queries for the feature jobs."""

from plumbline.housing import NUMERIC_INPUTS, RATIOS
from plumbline.plans.inputs_sql import (
    BLOCKS_CTE,
    RATIO_EXPRS,
    REQUESTS_CTE,
    SPLIT_CTES,
    render_per_column,
    build_unpivot_query,
)

_SCALED_COLUMNS = [*NUMERIC_INPUTS, *(ratio.name for ratio in RATIOS)]

_MEDIAN_TEMPLATE = "(SELECT coalesce(median({0}), 0) FROM train)"
_IMPUTE_EXPRS = render_per_column("coalesce({0}, " + _MEDIAN_TEMPLATE + ") AS {0}")
_MEAN_TEMPLATE = "coalesce(avg({0}), 0)"
_STDDEV_TEMPLATE = "if(min({0}) < max({0}), stddev_pop({0}), 1)"
_SCALER_STATS_TEMPLATE = (
    _MEAN_TEMPLATE + " AS {0}_center, " + _STDDEV_TEMPLATE + " AS {0}_spread"
)
_STANDARDIZE_TEMPLATE = "({0} - {0}_center) / {0}_spread"

_PREPARATION_CTES = f"""{SPLIT_CTES},
filled AS (SELECT *, {RATIO_EXPRS} FROM (SELECT * REPLACE ({_IMPUTE_EXPRS}) FROM sides)),
fitted AS (
    SELECT {render_per_column(_SCALER_STATS_TEMPLATE, _SCALED_COLUMNS)},
        list_sort(list_distinct(list(ocean_proximity))) AS categories
    FROM filled WHERE NOT is_test
)"""

_FEATURE_EXPRS = f"""{render_per_column("coalesce(" + _STANDARDIZE_TEMPLATE + ", 0) AS {0}", _SCALED_COLUMNS)},
    coalesce(array_to_string([if(c = ocean_proximity, '1', '0') FOR c IN categories], ''), '')
        AS indicators"""

PREPARE_FEATURES = f"""WITH {_PREPARATION_CTES}
SELECT block_id, is_test, median_house_value AS label, {_FEATURE_EXPRS} FROM filled, fitted"""

PREPARE_NEW_BLOCKS = f"""WITH {_PREPARATION_CTES}, {REQUESTS_CTE}
SELECT request_id, {_FEATURE_EXPRS}
FROM (SELECT *, {RATIO_EXPRS} FROM (SELECT * REPLACE ({_IMPUTE_EXPRS}) FROM requests)), fitted"""

FITTED_PREPARATION = f"""WITH {_PREPARATION_CTES},
numbers AS (
    SELECT unnest({_SCALED_COLUMNS}) AS feature, unnest([{render_per_column(_MEDIAN_TEMPLATE)}]) AS fill_value,
        unnest([{render_per_column("{0}_center", _SCALED_COLUMNS)}]) AS center,
        unnest([{render_per_column("{0}_spread", _SCALED_COLUMNS)}]) AS spread
    FROM fitted
)
SELECT list_position({_SCALED_COLUMNS}, feature) - 1 AS feature_index, feature,
    if(fill_value IS NULL, 'ratio', 'input') AS kind, fill_value, center, spread
FROM numbers
UNION ALL
SELECT (10 + generate_subscripts(categories, 1))::INTEGER, 'ocean_proximity_' || unnest(categories),
    'indicator', NULL, NULL, NULL
FROM fitted"""

IMPUTE_MEDIAN = f"""WITH {SPLIT_CTES}
SELECT block_id, is_test, {_IMPUTE_EXPRS},
    {render_per_column("(sides.{0} IS NULL)::INTEGER", separator=" + ")} AS n_filled
FROM sides"""

RATIO_FEATURES = f"WITH {BLOCKS_CTE} SELECT block_id, {RATIO_EXPRS} FROM blocks"

STANDARDIZE = f"""WITH {SPLIT_CTES}
SELECT block_id, is_test, {render_per_column(_STANDARDIZE_TEMPLATE + " AS {0}")}
FROM sides, (SELECT {render_per_column(_SCALER_STATS_TEMPLATE)} FROM train)"""

ONE_HOT = f"""WITH {SPLIT_CTES},
known AS (
    SELECT list_sort(list_distinct(list(county_code))) AS counties,
        list_sort(list_distinct(list(ocean_proximity))) AS categories
    FROM train
)
SELECT request_id, (len(counties) + len(categories))::INTEGER AS n_slots,
    list_position(counties, county_code) - 1 AS county_slot,
    (len(counties) + list_position(categories, ocean_proximity) - 1)::INTEGER AS proximity_slot
FROM new_blocks, known"""

NEW_VS_TRAIN_HISTOGRAM = f"""WITH {SPLIT_CTES}, {REQUESTS_CTE},
present AS (
    FROM (
        SELECT column_name, v, true AS is_train FROM ({build_unpivot_query("train", NUMERIC_INPUTS)})
        UNION ALL
        SELECT column_name, v, false FROM ({build_unpivot_query("requests", NUMERIC_INPUTS)})
    ) WHERE v IS NOT NULL
),
ranges AS (
    SELECT column_name, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo,
        max(v) + margin AS hi
    FROM present WHERE is_train GROUP BY column_name
),
binned AS (
    SELECT column_name, is_train, CASE WHEN v < lo THEN -1 WHEN v > hi THEN 50
        ELSE least(floor((v - lo) / ((hi - lo) / 50)), 49) END AS bin
    FROM present JOIN ranges USING (column_name)
)
SELECT column_name, bin::INTEGER AS bin,
    count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_new,
    n_train / nullif(sum(n_train) OVER (PARTITION BY column_name), 0) AS train_share,
    n_new / nullif(sum(n_new) OVER (PARTITION BY column_name), 0) AS new_share
FROM (FROM ranges, range(-1, 51) AS bins(bin)) LEFT JOIN binned USING (column_name, bin)
GROUP BY column_name, bin"""
