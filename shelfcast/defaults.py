"""Default business thresholds for the operators. Callers can override them."""

# Larger order lines are special orders, which are not fulfilled from stock.
MAX_ORDER_QUANTITY = 500
# Larger absolute quantities are data entry errors and their corrections.
MAX_PLAUSIBLE_QUANTITY = 20_000

# Minimum number of days with sales, and of days since the first sale, for a product to be forecast.
MIN_SALE_DAYS = 20
MIN_AGE_DAYS = 150
# A product first sold within this many days of the start of the data is assumed available from the start.
START_GRACE_DAYS = 14
# A product without a sale for longer than this is dormant.
DORMANT_AFTER_DAYS = 180
# The peak season runs from this month to the end of the year.
SEASON_FIRST_MONTH = 10

# Start of the winter break as (month, day); the countdown feature starts COUNTDOWN_DAYS earlier.
BREAK_START = (12, 24)
COUNTDOWN_DAYS = 90

# Lookback window, forecast horizon and predicted percentiles of daily units.
HISTORY_DAYS = 90
HORIZON_DAYS = 30
PERCENTILES = (10, 25, 50, 75, 90)

# Phrases so common in descriptions that they would dominate the top-level category clustering.
DOMINANT_PHRASES = ("set of", "polka dot", "heart", "christmas")
VECTOR_SIZE = 384

TIME_BINS = 105
SEED = 42
