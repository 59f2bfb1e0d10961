-- One invalid event makes the table refuse them all.
INSERT INTO mobile_events BY NAME
SELECT
    anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
    event_name, received_at, created_at
FROM staged_events;
