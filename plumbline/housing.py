"""Housing dataset configuration that the jobs pass to the generic operators."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from plumbline.operators.preparation import Ratio

KEY = "block_id"
LABEL = "median_house_value"
COUNTY = "county_code"
PROXIMITY = "ocean_proximity"
INCOME = "median_income"

NUMERIC_INPUTS = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    INCOME,
)
NUMERIC_COLUMNS = (*NUMERIC_INPUTS, LABEL)
INPUTS = (*NUMERIC_INPUTS, PROXIMITY)

# Raw CSV schemas. Field order matches the files.
LABELLED_CSV_SCHEMA = StructType(
    [StructField(name, DoubleType()) for name in NUMERIC_COLUMNS]
    + [StructField(PROXIMITY, StringType())]
)
UNLABELLED_CSV_SCHEMA = StructType(
    [field for field in LABELLED_CSV_SCHEMA if field.name != LABEL]
)

# Labels above this cap are top-coded, not measured.
LABEL_CAP = 500_000.0

# Lower bounds of income strata 1 to 5, in tens of thousands per year.
INCOME_BIN_EDGES = (0.0, 1.5, 3.0, 4.5, 6.0)

# Derived ratio features. The last one is optional.
RATIOS = (
    Ratio("rooms_per_household", "total_rooms", "households"),
    Ratio("population_per_household", "population", "households"),
    Ratio("bedrooms_per_room", "total_bedrooms", "total_rooms"),
)

# Hyperparameters for jobs that fit a single model without tuning.
ELASTIC_NET_PARAMS = {"alpha": 0.1, "l1_ratio": 0.9}
FOREST_PARAMS = {"max_depth": 10, "max_features": 0.5, "n_estimators": 100}
BOOSTING_PARAMS = {"learning_rate": 0.2, "max_depth": 5, "n_estimators": 200}

# Chart scales: degrees per map cell, people per unit of marker size, and price bin width.
MAP_CELL_DEGREES = 0.25
PEOPLE_PER_MARKER = 100
PRICE_BIN_WIDTH = 25_000.0
SCATTER_SAMPLE_SIZE = 1000
MAX_CHART_FEATURES = 15

TOP_ERRORS_PER_COUNTY = 10
MIN_ROWS_PER_COUNTY_MODEL = 50


def ratios(add_bedrooms_per_room: bool = True) -> tuple[Ratio, ...]:
    """Return the ratio features, optionally including ``bedrooms_per_room``."""
    return RATIOS if add_bedrooms_per_room else RATIOS[:-1]
