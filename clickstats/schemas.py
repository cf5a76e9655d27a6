"""Fixed schemas of the stored tables and of the inputs read by name."""

DELIVERIES = "batch_id string, arrival_seq bigint, received_at timestamp, envelope string"

RESULTS = (
    "test_id string, test_name string, evaluated_at timestamp, winner_variant bigint, "
    "raw_payload string, created_at timestamp, updated_at timestamp, arrival_seq bigint"
)

SNAPSHOTS = (
    "id bigint, test_id string, variant_id bigint, impressions bigint, clicks bigint, "
    "ctr decimal(10,6), recorded_at timestamp, arrival_seq bigint"
)

USER_EVENTS = (
    "user_id bigint, teaser_id bigint, event_type string, event_time string, "
    "device_type string, country string"
)

EXPORT_LINES = "file_name string, line_no bigint, line string"

RECORD_STATUS = "batch_id string, record_pos int, status string, test_id string, error string"

BATCH_STATUS = "batch_id string, processed bigint, errors bigint, status_code int, body string"

REJECTED = "batch_id string, record_pos int, arrival_seq bigint, error string, test_id string, body string"

RESULT_COLUMNS = [
    "test_id",
    "test_name",
    "evaluated_at",
    "winner_variant",
    "raw_payload",
    "created_at",
    "updated_at",
    "arrival_seq",
]

SNAPSHOT_COLUMNS = [
    "id",
    "test_id",
    "variant_id",
    "impressions",
    "clicks",
    "ctr",
    "recorded_at",
    "arrival_seq",
]
