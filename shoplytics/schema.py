"""Schemas and constants shared by batch and streaming jobs."""

# Fields of an event message's payload.
EVENT_FIELDS = ("user_id", "product_id", "event_type", "timestamp")

# Funnel stages, in funnel order, and the churn feature each one feeds.
STAGES = ("click", "add_to_cart", "purchase")
STAGE_FEATURES = {
    "click": "num_views",
    "add_to_cart": "num_cart_adds",
    "purchase": "num_purchases",
}

# Model inputs, in the order the model expects them.
FEATURES = ("num_views", "num_cart_adds", "session_duration")

WINDOW_WIDTH = "1 minute"
