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

INSERT INTO mobile_events BY NAME
SELECT
    anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
    event_name, received_at, created_at
FROM event_history
WHERE received_at IS NOT NULL
    AND created_at IS NOT NULL
    AND coalesce(length(anonymous_id), 0) <= 36
    AND coalesce(length(business_zoned), 0) <= 7
    AND coalesce(length(context_app_version), 0) <= 6
    AND coalesce(length(context_device_id), 0) <= 36
    AND coalesce(length(context_os_name), 0) <= 7
    AND coalesce(length(event_name), 0) <= 51;
