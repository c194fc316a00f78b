"""Explicit schemas of the standard tables, for streaming sources and text formats."""

DIMENSIONS = (
    "merchant_category",
    "merchant_country",
    "merchant_size",
    "issuer_country",
    "issuer_bank",
    "processor",
    "processor_type",
    "card_network",
    "card_type",
    "card_tier",
    "channel",
    "entry_mode",
    "wallet",
    "device_type",
    "local_currency",
    "txn_type",
    "verification_method",
    "verification_status",
    "cross_border",
    "recurring",
)
MEASURES = ("amount", "risk_score", "attempt_no", "card_age_days", "distance_km")
# Fill values for missing measures and dimensions, used by models and the rules derived from them.
MISSING_NUMBER, MISSING_CATEGORY = -1.0, "unknown"

# Numeric identifier columns, for which means and ranges are meaningless.
AUTH_ID_COLUMNS = ("auth_id", "merchant_id", "cust_xref_id")
CUSTOMER_ID_COLUMNS = ("cust_xref_id", "portfolio_id")

CARD_AUTHS_SCHEMA = f"""
    auth_id bigint, auth_ts timestamp_ntz, received_ts timestamp_ntz, merchant_id bigint, cust_xref_id bigint,
    {", ".join(f"{name} string" for name in DIMENSIONS)},
    amount decimal(12,2), risk_score bigint, attempt_no bigint, card_age_days bigint, distance_km double,
    approval_status string, decline_message string, is_fraud boolean
"""

TOPIC_RECORDS_SCHEMA = """
    partition_id bigint, log_offset bigint, topic string, log_ts timestamp_ntz, msg_key string, msg_value string
"""

CHAT_REQUESTS_SCHEMA = """
    request_id bigint, session_id string, user_id string, ts timestamp_ntz, logged_ts timestamp_ntz,
    message string, embedding array<float>,
    steps array<struct<route: string, task: string, question: string, answer: string>>, image_str string
"""

MEMORIES_SCHEMA = "id bigint, session_id string, user_id string, message string, embedding array<float>, ts timestamp_ntz"

EPISODES_SCHEMA = "episode_id bigint, session_id string, ts timestamp_ntz, role string, message string"

SCRAPES_SCHEMA = """
    request_id string, merchant_id bigint, scraped_ts timestamp_ntz, status string, website_url string,
    user_prompt string,
    result struct<
        products: array<struct<name: string, vendor: string, price: string>>,
        return_refund_policy: string,
        payment_mode: array<string>,
        contact_information: struct<
            contact_page: string, social_media: struct<facebook: string, instagram: string>>>,
    error string, page_text string
"""
