"""Default settings for the companion search. Operators accept overrides as arguments."""

from fractions import Fraction

# Pairs: an encounter is two cars seen less than WINDOW_S seconds apart. Pairs with more than
# PAIR_THRESHOLD encounters are companions.
WINDOW_S = 90
PAIR_THRESHOLD = 20
STRONG_THRESHOLD = 10_000
HIERARCHY_THRESHOLDS = (PAIR_THRESHOLD, 100, 1_000, STRONG_THRESHOLD)

# Pruning: for each day, drop the busiest roads, then the cars seen fewer than MIN_DAILY times.
TOP_N_ROADS = 6
MIN_DAILY = 10

# Baskets: a gap of GAP_S seconds ends a session. Minimum support is a fraction or count of baskets.
GAP_S = 60
MIN_SUPPORT = 0.01
MIN_BASKETS = 5
MIN_CONFIDENCE = Fraction(4, 5)

# Rows shown in previews.
PREVIEW_PAIRS = 20
PREVIEW_CARS = 100

# Allowed lateness for the live feed, measured from a sighting's event time.
MAX_DELAY_S = 3_600

# Sentinel id that cameras log when they cannot read a plate.
UNREAD_PLATE_ID = 0
