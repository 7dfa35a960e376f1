"""Default date parameters for plans."""

from datetime import datetime

# Reporting month for costs and availability; the end is exclusive.
PERIOD_START = datetime(2025, 3, 1)
PERIOD_END = datetime(2025, 4, 1)

# Timestamp for refreshed rollups and scheduled alerts, fixed so that runs are reproducible.
RUN_TIME = datetime(2025, 4, 10)

# Detectors are trained on data before this cutoff and score the data after it.
TRAIN_BEFORE = datetime(2025, 3, 24)
