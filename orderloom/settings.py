"""Default settings for the shop group. Jobs accept dates as parameters; a data directory contains these shops."""

from datetime import date, datetime

COUNTRIES = ("CZ", "SK", "PL", "RO", "IT")

# Loaded rows identify their source file by this base URL followed by the file path.
STORE_URL = "blob://shop.example/"

# Extraction timestamp of a data directory; see ``orderloom.as_extracted``.
EXTRACTED_AT = datetime(2023, 5, 1)

# Retention cutoff: customers with no order created or updated since this timestamp are erased.
RETAINED_SINCE = datetime(2022, 1, 1)

# The last day covered by the loaded orders tables.
LAST_LOADED_DAY = date(2022, 12, 31)

# Snapshot dates for customer features, and the subsets used for training, evaluation and reporting.
SNAPSHOT_DATES = tuple(date(2022, month, 1) for month in range(1, 13))
TRAIN_DATES = SNAPSHOT_DATES[:4]
EVAL_DATES = SNAPSHOT_DATES[1:]
REPORT_DATES = SNAPSHOT_DATES[8:]
