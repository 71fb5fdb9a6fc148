"""Values whose exact content defines results: rule lists, vocabularies,
thresholds and model constants."""

# Stock-code prefix rules, tested in this order; the first match wins,
# no match gives "other".
CATEGORY_PREFIX_RULES = [
    ("20", "gift_wrap"),
    ("21", "homewares"),
    ("22", "kitchenware"),
    ("23", "bags_cases"),
    ("47", "stationery"),
    ("48", "seasonal"),
    ("71", "art_craft"),
    ("84", "decorative"),
    ("85", "novelty"),
    ("POST", "postage"),
]
DEFAULT_CATEGORY = "other"

# Token vocabulary of product categories (0 = padding, 1 = unknown).
CATEGORY_VOCAB = {
    "<PAD>": 0, "<UNK>": 1,
    "gift_wrap": 2, "homewares": 3, "kitchenware": 4, "bags_cases": 5,
    "stationery": 6, "seasonal": 7, "art_craft": 8, "decorative": 9,
    "novelty": 10, "postage": 11, "other": 12,
}
# The 11 real categories in vocabulary order (ids 2..12).
CATEGORIES_IN_ORDER = [c for c, i in sorted(CATEGORY_VOCAB.items(), key=lambda kv: kv[1]) if i >= 2]

# Token vocabulary of acquisition channels (0 = padding, 1 = unknown).
CHANNEL_VOCAB = {
    "<PAD>": 0, "<UNK>": 1,
    "organic": 2, "paid_search": 3, "paid_social": 4, "email": 5,
    "referral": 6, "direct": 7,
}

# Channel stand-in draw: options and their weights in percent.
CHANNEL_WEIGHTS = [
    ("organic", 15), ("paid_search", 30), ("paid_social", 20),
    ("email", 15), ("referral", 10), ("direct", 10),
]

# Shipping country -> stand-in industry vertical; any other country -> "other".
COUNTRY_VERTICAL = {
    "United Kingdom": "retail", "Germany": "manufacturing", "France": "ecommerce",
    "EIRE": "retail", "Spain": "retail", "Netherlands": "ecommerce",
    "Belgium": "ecommerce", "Switzerland": "fintech", "Australia": "saas",
    "Norway": "ecommerce",
}

# Company-size labels of the firmographic slices, smallest to largest.
COMPANY_SIZES = ["smb", "mid_market", "enterprise"]

# Value segments: (name, exclusive lower bound on 36-month value, CAC share).
SEGMENTS = [
    ("champions", 10000.0, 0.50),
    ("high_value", 5000.0, 0.40),
    ("medium_value", 1000.0, 0.30),
    ("low_value", None, 0.20),
]
COLD_START_CAC_SHARE = 0.40
COLD_START_12M_SHARE = 0.35

# Coarse percentile steps: (exclusive lower bound on value, percentile).
PERCENTILE_STEPS = [(10000.0, 95), (5000.0, 85), (2000.0, 70), (1000.0, 55), (500.0, 40)]
PERCENTILE_STEP_FLOOR = 20
# Interval used when a score has none stored: +-40 % of the point value.
FALLBACK_INTERVAL_SHARE = 0.40

# Money model constants.
PROFIT_MARGIN = 0.20
ANNUAL_DISCOUNT_RATE = 0.10
DEFAULT_PENALIZER = 0.001
DAYS_PER_MONTH = 30
MONTH_LENGTH_DAYS_COHORT = 30.44

# Quality targets for delivered predictions: metric -> (target, must be above?).
METRIC_TARGETS = [
    ("mae_pct", 15.0, False),
    ("gini", 0.65, True),
    ("lift", 3.0, True),
    ("calibration_error", 0.10, False),
    ("r2", 0.85, True),
]

# Multi-horizon Huber loss weights and threshold.
HUBER_DELTA = 1.0
HUBER_HORIZON_WEIGHTS = (0.3, 0.3, 0.4)

# The 13 stacked-model input features.
META_FEATURES = [
    "bgnbd_ltv_12m", "bgnbd_ltv_36m", "transformer_ltv_12m", "transformer_ltv_36m",
    "probability_alive", "frequency", "monetary_avg", "recency_days", "t_days",
    "purchase_variance", "orders_count", "avg_days_between_orders", "unique_categories",
]
