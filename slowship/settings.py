"""Default settings of the delivery pipeline.

These are the values the pipeline was configured with; every operator takes
them as arguments, so a caller can pass others.
"""

# Feed columns, in table order.
FEED_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "customer_state", "seller_state", "product_category_name_english",
    "items_count", "price_sum", "freight_value_sum", "payments_count",
    "payment_value_sum", "payment_type_main", "payment_installments_max",
    "same_state_flag", "purchase_month", "purchase_dayofweek", "purchase_hour",
    "is_weekend", "delivery_time_days", "is_long_delivery",
]

# Numeric feed columns, in table order.
NUMERIC_COLUMNS = [
    "items_count", "price_sum", "freight_value_sum", "payments_count",
    "payment_value_sum", "payment_installments_max", "same_state_flag",
    "purchase_month", "purchase_dayofweek", "purchase_hour", "is_weekend",
    "delivery_time_days", "is_long_delivery",
]

# Text feed columns, in table order (the purchase time is a time, not text).
TEXT_COLUMNS = [
    "order_id", "customer_id", "order_status", "customer_state",
    "seller_state", "product_category_name_english", "payment_type_main",
]

KEY_COLUMN = "order_id"
TIME_COLUMN = "order_purchase_timestamp"
TARGET_COLUMN = "is_long_delivery"
BATCH_SIZE = 5000

# Columns every batch must hold.
REQUIRED_COLUMNS = [
    "order_id", "order_purchase_timestamp", "customer_state", "seller_state",
    "price_sum", "freight_value_sum", "items_count", "is_long_delivery",
]

# Quality limits and cleaning rules.
MAX_MISSING_RATIO = 0.35
MAX_DUPLICATE_RATIO = 0.05
DROP_COLUMNS_MISSING_RATIO = 0.60
CATEGORICAL_FILL_VALUE = "unknown"
ALLOWED_TARGET_VALUES = [0, 1]

# Label threshold quantile.
LONG_DELIVERY_QUANTILE = 0.75

# Model features: the feed minus the key, leakage columns and the label.
DROP_BEFORE_TRAINING = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "delivery_time_days",
]
MODEL_NUMERIC_FEATURES = [
    "items_count", "price_sum", "freight_value_sum", "payments_count",
    "payment_value_sum", "payment_installments_max", "same_state_flag",
    "purchase_month", "purchase_dayofweek", "purchase_hour", "is_weekend",
]
MODEL_CATEGORICAL_FEATURES = [
    "customer_state", "seller_state", "product_category_name_english",
    "payment_type_main",
]

# Columns whose drift against earlier batches is tracked.
DRIFT_COLUMNS = ["price_sum", "freight_value_sum", "items_count", "payment_value_sum"]

# Exploration settings.
TOP_SEGMENTS = 15
MIN_SEGMENT_ROWS = 100
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200
TOP_MISSING = 20
TOP_FEATURES = 10

RANDOM_SEED = 42
N_SPLITS = 4
