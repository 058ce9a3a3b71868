"""Business assumptions and experiment settings shared across jobs."""

from decimal import Decimal
from fractions import Fraction

SEED = 42
TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5
TEST_FOLD = 0

# Outreach economics: cost per offer in dollars, fraction of contacted churners retained, months of retained revenue.
OFFER_COST = 35
SAVE_RATE = Decimal("0.30")
HORIZON_MONTHS = 12
PROJECTED_BOOK_SIZE = 500_000

DEFAULT_THRESHOLD_PCT = 50
DEPLOYED_THRESHOLD_PCT = 31
MEDIUM_THRESHOLD_RATIO = Decimal("0.6")

RECALL_TARGET = 0.80
ROC_AUC_TARGET = 0.83
