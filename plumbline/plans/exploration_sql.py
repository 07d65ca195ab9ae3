"""DuckDB reference queries for the exploration jobs."""

from plumbline.housing import LABELLED_CSV_SCHEMA, NUMERIC_INPUTS
from plumbline.plans.inputs_sql import (
    BLOCKS_CTE,
    REQUESTS_CTE,
    build_cleaning_query,
    build_unpivot_query,
)

_LINE_ITEM_NUMERIC_COLUMNS = (
    "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax"
).split()

_SUMMARY_STATS_EXPRS = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value"""

_LABEL_STATS_CTES = f"""{BLOCKS_CTE},
house_values AS (SELECT median_house_value AS v FROM blocks),
shape AS (
    SELECT count(*) AS total, min(v) AS lo, max(v) AS hi,
        stddev_samp(v) * pow(total, -1 / 5) AS h,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM house_values HAVING lo < hi
)"""

_DENSITY_EXPR = "(SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM house_values) / (h * sqrt(2 * pi()))"

_TREND_LINE_EXPRS = """if(
        count(DISTINCT median_income) > 1, regr_slope(median_house_value, median_income), NULL
    ) AS slope,
    if(slope IS NOT NULL, regr_intercept(median_house_value, median_income), NULL) AS intercept"""

_BOX_STATS_EXPRS = """count(*) AS n, q1, median, q3,
    least(min(median_house_value) FILTER (median_house_value >= low), q1) AS whisker_lo,
    greatest(max(median_house_value) FILTER (median_house_value <= high), q3) AS whisker_hi,
    count(*) FILTER (median_house_value NOT BETWEEN low AND high) AS n_outliers"""


def _build_iqr_fence_ctes(group_col: str) -> str:
    return f"""{BLOCKS_CTE},
boxes AS (
    SELECT {group_col}, quantile_cont(median_house_value, 0.25) AS q1,
        quantile_cont(median_house_value, 0.5) AS median,
        quantile_cont(median_house_value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM blocks GROUP BY {group_col}
),
fenced AS (FROM blocks JOIN boxes USING ({group_col}))"""


EXPLORE_REPORT = f"""WITH {BLOCKS_CTE},
profiles AS (
    SELECT column_name, 'double' AS data_type, count(*) AS n_rows, count(v) AS n_present,
        {_SUMMARY_STATS_EXPRS}
    FROM ({build_unpivot_query("blocks")}) GROUP BY column_name
    UNION ALL BY NAME
    SELECT 'ocean_proximity' AS column_name, 'string' AS data_type, count(*) AS n_rows,
        count(ocean_proximity) AS n_present
    FROM blocks
)
SELECT column_name, list_position({LABELLED_CSV_SCHEMA.names}, column_name) AS column_no, data_type,
    n_rows, n_rows - n_present AS n_missing, n_present, 100 * n_missing / n_rows AS pct_missing,
    mean, std, min_value, p25, p50, p75, max_value
FROM profiles"""

PROFILE_MISSING = f"""WITH {REQUESTS_CTE}
SELECT *, 100 * n_missing / n_rows AS pct_missing FROM (
    SELECT column_name, 'double' AS data_type, count(*) AS n_rows, count(*) - count(v) AS n_missing
    FROM ({build_unpivot_query("requests", NUMERIC_INPUTS)}) GROUP BY column_name
    UNION ALL
    SELECT 'ocean_proximity', 'string', count(*), count(*) - count(ocean_proximity) FROM requests
) WHERE n_missing > 0"""

DESCRIBE_NUMERIC = f"""WITH items AS ({build_cleaning_query("lineitem", _LINE_ITEM_NUMERIC_COLUMNS)})
SELECT column_name, count(v) AS n, {_SUMMARY_STATS_EXPRS}
FROM ({build_unpivot_query("items", _LINE_ITEM_NUMERIC_COLUMNS)}) GROUP BY column_name"""

HISTOGRAM = f"""WITH {BLOCKS_CTE},
present AS (SELECT column_name, v FROM ({build_unpivot_query("blocks")}) WHERE v IS NOT NULL),
ranges AS (
    SELECT column_name, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS lo,
        (max(v) + margin - lo) / 50 AS w
    FROM present GROUP BY column_name
),
counts AS (
    SELECT column_name, least(floor((v - lo) / w), 49) AS bin, count(*) AS n
    FROM present JOIN ranges USING (column_name) GROUP BY ALL
)
SELECT column_name, bin::INTEGER AS bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi,
    coalesce(n, 0) AS n
FROM (FROM ranges, range(50) AS bins(bin)) LEFT JOIN counts USING (column_name, bin)"""

GEO_DENSITY = f"""WITH {BLOCKS_CTE}
SELECT floor(longitude / 0.25)::BIGINT AS cell_x, floor(latitude / 0.25)::BIGINT AS cell_y,
    count(*) AS n, coalesce(sum(population), 0) AS population,
    coalesce(sum(population), 0) / 100 AS marker_size, avg(median_house_value) AS mean_value
FROM blocks WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY cell_x, cell_y"""

CORR_MATRIX = f"""WITH {BLOCKS_CTE},
cells AS (SELECT block_id, column_name, v FROM ({build_unpivot_query("blocks")}))
SELECT *, round_even(corr, 2) AS corr_rounded FROM (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n,
        if(isfinite(corr(a.v, b.v)), corr(a.v, b.v), NULL) AS corr
    FROM cells AS a JOIN cells AS b USING (block_id) GROUP BY column_a, column_b
)"""

OLS_LINE = f"""WITH {BLOCKS_CTE}
SELECT count(*) AS n, {_TREND_LINE_EXPRS}, min(median_income) AS x_min, max(median_income) AS x_max,
    intercept + slope * x_min AS y_at_min, intercept + slope * x_max AS y_at_max
FROM blocks WHERE median_income IS NOT NULL"""

SAMPLE_POINTS = f"""WITH {BLOCKS_CTE}
SELECT block_id, longitude, latitude, population, median_income, median_house_value,
    population / 100 AS marker_size
FROM blocks WHERE longitude + latitude + population + median_income IS NOT NULL
ORDER BY md5('plot:42:' || block_id) LIMIT 1000"""

TARGET_HIST_KDE = f"""WITH {_LABEL_STATS_CTES},
widths AS (
    SELECT *, greatest(
        ceil(log2(total) + 1), ceil((hi - lo) / nullif(2 * iqr * pow(total, -1 / 3), 0))
    )::INTEGER AS k, (hi - lo) / k AS w
    FROM shape
),
bins AS (SELECT *, lo + (bin + 0.5) * w AS x FROM (SELECT *, unnest(range(k)) AS bin FROM widths))
SELECT bin::INTEGER AS bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi,
    (SELECT count(*) FROM house_values WHERE least(floor((v - lo) / w), k - 1) = bin) AS n,
    total * w * {_DENSITY_EXPR} AS curve
FROM bins"""

KDE = f"""WITH {_LABEL_STATS_CTES},
grid AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM shape, range(200) AS points(point))
SELECT point::INTEGER AS point, x, h AS bandwidth, {_DENSITY_EXPR} AS density FROM grid"""

BOX_STATS = f"""WITH {_build_iqr_fence_ctes("ocean_proximity")}
SELECT ocean_proximity, {_BOX_STATS_EXPRS} FROM fenced GROUP BY ocean_proximity, q1, median, q3"""

BOX_OUTLIERS = f"""WITH {_build_iqr_fence_ctes("ocean_proximity")}
SELECT block_id, ocean_proximity, median_house_value,
    if(median_house_value < low, 'low', 'high') AS side, if(side = 'low', low, high) AS fence
FROM fenced WHERE median_house_value NOT BETWEEN low AND high"""

COUNTY_EXPLORATION = f"""WITH {_build_iqr_fence_ctes("county_code")}
SELECT county_code, {_BOX_STATS_EXPRS}, {_TREND_LINE_EXPRS} FROM fenced GROUP BY county_code, q1, median, q3"""

CHART_TABLES = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, count(*) AS n_rows, coalesce(sum(n), 0)::BIGINT AS total_n "
    f"FROM ({query})"
    for chart, query in {
        "numeric_distributions": HISTOGRAM,
        "geographic_prices": GEO_DENSITY,
        "correlation_matrix": CORR_MATRIX,
        "income_vs_price": OLS_LINE,
        "target_distribution": TARGET_HIST_KDE,
        "ocean_proximity_boxplot": BOX_STATS,
    }.items()
)
