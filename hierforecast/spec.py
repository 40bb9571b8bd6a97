"""Names and default parameters shared by the operators."""

from __future__ import annotations

# A series is one (store, dept) pair observed once a week.
KEYS = ("store", "dept")
TIME = "date"

# Hierarchy levels from leaf to root, and the key prefix that defines each.
LEVEL_KEYS = {"dept": ("store", "dept"), "store": ("store",), "chain": ()}

# Reconciliation methods, in report order, and the label of the raw model row.
METHODS = ("bottom_up", "top_down", "mint", "erm")
BASE_METHOD = "base_gbm"

# Holdout length in distinct weeks.
HOLDOUT_WEEKS = 12

# Store formats and their numeric codes.
STORE_TYPE_CODES = {"A": 0, "B": 1, "C": 2}

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
MEDIAN_FILLED = ("cpi", "unemployment")
COVARIATES = ("temperature", "fuel_price") + MARKDOWNS + MEDIAN_FILLED

# Columns filled per store in (dept, date) order after the joins.
STORE_FILLED = ("store_size", "store_type_enc") + COVARIATES

LAGS = (1, 2, 4)
ROLLING_SIZES = (4, 8)
WARMUP_ROWS = 8
HOLIDAY_WEIGHT = 1.25

# The 25 model inputs, in vector order.
FEATURES = (
    "week_of_year", "month", "quarter", "year", "year_idx",
    "lag_1w", "lag_2w", "lag_4w",
    "roll_mean_4w", "roll_mean_8w",
    "holiday_flag", "holiday_weight",
    "temperature", "fuel_price", "cpi", "unemployment",
    "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
    "store_size", "store_type_enc",
    "store", "dept",
)

# Boosted-tree presets: the default model and the larger one.
GBT_DEFAULT = dict(max_iter=150, step_size=0.1, max_depth=5, subsampling_rate=0.8,
                   feature_subset="all", seed=42)
GBT_LARGE = dict(max_iter=300, step_size=0.05, max_depth=6, subsampling_rate=0.8,
                 feature_subset="0.8", seed=42)

RIDGE_ALPHA = 1.0
RIDGE_MIN_ROWS = 3

# Inventory costing defaults: service-level z, lead time in weeks, cost rates.
SERVICE_Z = 1.645
LEAD_TIME_WEEKS = 2
HOLDING_RATE = 0.25
STOCKOUT_RATE = 1.50

SIGNIFICANCE_ALPHA = 0.05
LRV_FLOOR = 1e-10
