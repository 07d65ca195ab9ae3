"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries are written for clarity and are not intended to scale.
"""

from collections.abc import Iterable

from plumbline.housing import NUMERIC_COLUMNS, NUMERIC_INPUTS, RATIOS


def render_per_column(
    template: str, columns: Iterable[str] = NUMERIC_INPUTS, separator: str = ", "
) -> str:
    """Render ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(column) for column in columns)


def build_cleaning_query(table: str, columns: Iterable[str] = NUMERIC_COLUMNS) -> str:
    """Build a query that replaces NaN and infinite values in ``columns`` with null."""
    return f"SELECT * REPLACE ({render_per_column('if(isfinite({0}), {0}, NULL) AS {0}', columns)}) FROM {table}"


def build_unpivot_query(table: str, columns: Iterable[str] = NUMERIC_COLUMNS) -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and a value column ``v``."""
    select_template = "SELECT *, '{0}' AS column_name, {0}::DOUBLE AS v FROM " + table
    return render_per_column(select_template, columns, " UNION ALL ")


def ratios(template: str = "{0}") -> dict[str, str]:
    """Map each ratio name to its SQL expression, formatting input columns with ``template``."""
    return {
        name: f"{template.format(numerator)} / nullif({template.format(denominator)}, 0)"
        for name, numerator, denominator in RATIOS
    }


RATIO_EXPRS = ", ".join(f"{expr} AS {name}" for name, expr in ratios().items())

BLOCKS_CTE = f"blocks AS (FROM ({build_cleaning_query('housing_blocks')}) WHERE median_house_value <= 500000)"

REQUESTS_CTE = f"requests AS ({build_cleaning_query('new_blocks', NUMERIC_INPUTS)})"

INCOME_CATEGORY_EXPR = """CASE WHEN median_income > 6 THEN 5 WHEN median_income > 4.5 THEN 4
    WHEN median_income > 3 THEN 3 WHEN median_income > 1.5 THEN 2
    WHEN median_income > 0 THEN 1 END"""

SPLIT_CTES = f"""{BLOCKS_CTE},
strata AS (
    SELECT *, coalesce({INCOME_CATEGORY_EXPR}, 0) AS stratum, md5('42:' || block_id) AS digest
    FROM blocks
),
sizes AS (
    SELECT stratum, count(*) AS n, sum(count(*)) OVER () AS total, (total + 4) // 5 AS places
    FROM strata GROUP BY stratum
),
quotas AS (
    SELECT stratum, n * places // total + (
        row_number() OVER (ORDER BY n * places % total DESC, stratum)
        <= places - sum(n * places // total) OVER ()
    )::INTEGER AS quota
    FROM sizes
),
sides AS (
    SELECT strata.*, row_number() OVER (PARTITION BY stratum ORDER BY digest) <= quota AS is_test
    FROM strata JOIN quotas USING (stratum)
),
train AS (FROM sides WHERE NOT is_test)"""

COMPLETE_MODELS_QUERY = "FROM saved_models WHERE features IS NOT NULL"
LATEST_MODEL_QUERY = (
    f"{COMPLETE_MODELS_QUERY} ORDER BY training_date DESC, model_id DESC LIMIT 1"
)

ERROR_METRIC_EXPRS = """sqrt(avg((prediction - median_house_value) ** 2)) AS rmse,
    avg(abs(prediction - median_house_value)) AS mae,
    if(count(DISTINCT median_house_value) > 1, 1 - rmse ** 2 / var_pop(median_house_value), NULL)
        AS r2"""


def build_prediction_ctes(table: str, models_query: str = LATEST_MODEL_QUERY) -> str:
    """Build CTEs ending in ``predicted``, which scores a cleaned table with each selected model."""
    impute_template = "coalesce({0}, fills['{0}'])"
    feature_exprs = {
        name: impute_template.format(name) for name in NUMERIC_INPUTS
    } | ratios(impute_template)
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in feature_exprs.items()
    )
    return f"""models AS ({models_query}),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {table}),
terms AS (
    SELECT model_id, generate_subscripts(features, 1) - 1 AS feature_index,
        unnest(features, recursive := true)
    FROM models
),
gaps AS (SELECT model_id, map(list(feature), list(fill_value)) AS fills FROM terms GROUP BY ALL),
inputs AS MATERIALIZED (
    SELECT row_no, model_id, feature_index, weight, coalesce(if(
        spread IS NULL,
        (feature = 'ocean_proximity_' || ocean_proximity)::DOUBLE,
        (CASE feature {when_clauses} END - center) / spread
    ), 0) AS x
    FROM numbered, terms JOIN gaps USING (model_id)
),
vectors AS (
    SELECT row_no, model_id, list(x ORDER BY feature_index) AS xs FROM inputs GROUP BY ALL
),
forest AS (
    SELECT model_id, tree.weight,
        [n.feature_index + 1 FOR n IN tree.nodes] AS tested,
        [n.threshold FOR n IN tree.nodes] AS thresholds,
        [n.left_node + 1 FOR n IN tree.nodes] AS lefts,
        [n.right_node + 1 FOR n IN tree.nodes] AS rights,
        [n.leaf_value FOR n IN tree.nodes] AS leaf_values
    FROM (SELECT model_id, unnest(trees) AS tree FROM models)
),
depths AS (
    SELECT lefts, rights, 1 AS node, 0 AS depth FROM forest
    UNION ALL
    SELECT lefts, rights, unnest([lefts[node], rights[node]]), depth + 1
    FROM depths WHERE lefts[node] IS NOT NULL
),
sums AS (
    SELECT row_no, model_id, fsum(part) AS total FROM (
        SELECT row_no, model_id, x * weight AS part FROM inputs
        UNION ALL
        SELECT row_no, model_id, weight * leaf_values[list_reduce(levels, lambda node, _: coalesce(
            if(xs[tested[node]] <= thresholds[node], lefts[node], rights[node]), node
        ), 1)]
        FROM vectors JOIN forest USING (model_id), (SELECT range(max(depth)) AS levels FROM depths)
    ) GROUP BY row_no, model_id
),
predicted AS (
    SELECT numbered.*, model_id, model_type, intercept + total AS prediction
    FROM numbered JOIN sums USING (row_no) JOIN models USING (model_id)
)"""
