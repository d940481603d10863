"""Business parameters of the collection engine.

Everything here is a default that the jobs accept as an argument; none of it
is read from the environment.
"""

from __future__ import annotations

import datetime as dt

# Reporting date of the demo portfolio.
AS_OF = dt.date(2024, 12, 31)

# Six-month behaviour window: rows due on or after as_of minus this many months.
LOOKBACK_MONTHS = 6

# Warehouse calendar (dim_date) bounds; facts due outside it are rejected.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2034, 12, 31)

# Source system tags.
LOAN_SOURCE = "COREBANK"
CARD_SOURCE = "CORECARD"

# Fixed loan products: code and display name.
LOAN_PRODUCTS = (
    ("HOME", "Vay thế chấp nhà"),
    ("CAR", "Vay thế chấp ô tô"),
    ("BUSINESS", "Vay kinh doanh"),
)

# Default risk weights (config version 1): alpha (recent overdue count),
# beta (recent max DPD), gamma (current DPD), delta (balance band),
# epsilon (source points).
DEFAULT_WEIGHTS = {
    "alpha": 20.0,
    "beta": 25.0,
    "gamma": 0.5,
    "delta": 10.0,
    "epsilon": 5.0,
}
WEIGHT_NAMES = ("alpha", "beta", "gamma", "delta", "epsilon")
# Column names of the weights in the stored weight history.
WEIGHT_COLUMNS = {
    "alpha": "alpha_num_overdue_6m",
    "beta": "beta_max_dpd_6m",
    "gamma": "gamma_dpd_current",
    "delta": "delta_amount_band",
    "epsilon": "epsilon_product_source_mortgage",
}

# DPD buckets: lowest DPD of the bucket, bucket name, contact channel.
# DPD null or <= 0 is ON_TIME with channel NONE.
DPD_BUCKETS = (
    (1, "A", "EMAIL"),
    (10, "B", "SMS"),
    (20, "C", "CALL"),
    (30, "D", "FIELD"),
)
ON_TIME_BUCKET = "ON_TIME"
NO_CHANNEL = "NONE"

# Collector team that works each channel.
CHANNEL_TEAMS = (
    ("EMAIL", "EMAIL_SMS"),
    ("SMS", "EMAIL_SMS"),
    ("CALL", "CALL"),
    ("FIELD", "FIELD"),
)

# Balance bands in VND: below the limit gives the points; otherwise TOP_BAND_POINTS.
AMOUNT_BANDS = (
    (100_000_000, 10),
    (500_000_000, 30),
    (1_000_000_000, 60),
)
TOP_BAND_POINTS = 100

# Source points: the loan system scores higher than the card system.
LOAN_SOURCE_POINTS = 10
OTHER_SOURCE_POINTS = 5

# Task statuses a collector may set.
TASK_STATUSES = ("PENDING", "IN_PROGRESS", "DONE", "SKIPPED")
INITIAL_STATUS = "PENDING"

# Installment statuses.
PAID, PARTIAL, OVERDUE, PENDING = "PAID", "PARTIAL", "OVERDUE", "PENDING"

# Dashboard risk histogram: upper bounds (exclusive) and labels; the rest is "100+".
RISK_BINS = (
    (20.0, "0–20"),
    (40.0, "20–40"),
    (60.0, "40–60"),
    (80.0, "60–80"),
    (100.0, "80–100"),
)
RISK_TOP_BIN = "100+"

# What-if histogram edges; bins are right-closed (a, b].
WHATIF_EDGES = (0, 500, 1000, 1500, 2000, 2500, 3000, 4000, 5000, 7000, 10000)

# Size of the what-if top list.
WHATIF_TOP_N = 20

# Worklist tiers by global rank.
WORKLIST_TIERS = ((3, "top3"), (10, "top10"))

# Payment history length per task.
HISTORY_LENGTH = 6

# Weight history seed.
SEED_APPLIED_BY = "system"
SEED_DESCRIPTION = "Initial scoring weights"
APPLY_DEFAULT_USER = "manager"
APPLY_DEFAULT_DESCRIPTION = "Applied via What-If UI"
