"""Domain constants of the panel: thresholds, year ranges, table names, limits."""

# Canopy-density thresholds (percent) that the loss data is published at.
ALLOWED_THRESHOLDS = (0, 10, 15, 20, 25, 30, 50, 75)
# Thresholds that carry carbon-flux data.
CARBON_THRESHOLDS = (30, 50, 75)
# The single threshold of the primary-forest data, also the default of all tools.
PRIMARY_THRESHOLD = 30
DEFAULT_THRESHOLD = 30

# Year columns each sheet is expected to deliver.
LOSS_YEARS = tuple(range(2001, 2025))
PRIMARY_YEARS = tuple(range(2002, 2025))
CARBON_YEARS = tuple(range(2001, 2025))
# Year range the primary sheet is validated against before a build.
PRIMARY_VALIDATION_YEARS = tuple(range(2002, 2024))

# Names of the written tables.
FACT_LOSS = "fact_tree_cover_loss"
FACT_PRIMARY = "fact_primary_forest"
FACT_CARBON = "fact_carbon"
DIM_LOCATION = "dim_location"
DIM_TIME = "dim_time"
FACT_TABLES = (FACT_LOSS, FACT_PRIMARY, FACT_CARBON)

# Minimum row counts for a written fact to pass export validation.
MIN_EXPORT_ROWS = {FACT_LOSS: 30000, FACT_PRIMARY: 1500, FACT_CARBON: 10000}
# Expected size of the loss fact and the tolerated relative deviation.
EXPECTED_LOSS_ROWS = 31680
ROW_COUNT_TOLERANCE = 0.1
# Share of non-NULL cells a table needs to pass the completeness check.
COMPLETENESS_LIMIT = 0.70

# Column-name fragments of signed measures, never treated as negatives.
SIGNED_COLUMN_MARKERS = ("net_flux", "removals")

# Largest n accepted by the ranking tools.
MAX_RANK_N = 50
