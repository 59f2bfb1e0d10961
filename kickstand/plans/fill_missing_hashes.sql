-- Loads hash the rows that they add. This catches rows that reached the table in another way.
CREATE OR REPLACE TEMPORARY VIEW days_missing_hashes AS
SELECT DISTINCT event_date FROM mobile_events WHERE col_hash IS NULL;

CREATE OR REPLACE TEMPORARY VIEW hashed_days AS
SELECT
    * EXCEPT (col_hash, event_date),
    coalesce(
        col_hash,
        row_hash(
            anonymous_id, business_zoned, context_app_version, context_device_id,
            context_os_name, event_name, received_at, created_at
        )
    ) AS col_hash
FROM mobile_events
LEFT SEMI JOIN days_missing_hashes USING (event_date);
