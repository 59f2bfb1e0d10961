-- The limits and NOT NULL are stored with the table, and every write is held to them.
CREATE TABLE IF NOT EXISTS mobile_events (
    anonymous_id VARCHAR(36),
    business_zoned VARCHAR(7),
    context_app_version VARCHAR(6),
    context_device_id VARCHAR(36),
    context_os_name VARCHAR(7),
    event_name VARCHAR(51),
    received_at TIMESTAMP_NTZ NOT NULL,
    created_at TIMESTAMP_NTZ NOT NULL,
    col_hash STRING,
    event_date DATE GENERATED ALWAYS AS (CAST(created_at AS DATE))
) PARTITIONED BY (event_date);
