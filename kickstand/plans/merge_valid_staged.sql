INSERT INTO mobile_events BY NAME
SELECT
    anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
    event_name, received_at, created_at
FROM staged_events
WHERE received_at IS NOT NULL
    AND created_at IS NOT NULL
    AND coalesce(length(anonymous_id), 0) <= 36
    AND coalesce(length(business_zoned), 0) <= 7
    AND coalesce(length(context_app_version), 0) <= 6
    AND coalesce(length(context_device_id), 0) <= 36
    AND coalesce(length(context_os_name), 0) <= 7
    AND coalesce(length(event_name), 0) <= 51;

-- One shuffle, into ranges of time, brings repeats together and gathers each day for the write.
-- Hashes do not compress, so they are computed after it.
INSERT OVERWRITE mobile_events WITH (gathered = true)
WITH events AS (
    SELECT * EXCEPT (col_hash, event_date) FROM mobile_events
),
-- A row with very many copies would crowd one task, so it enters the shuffle just once.
floods AS (
    SELECT * EXCEPT (col_hash, event_date)
    FROM mobile_events TABLESAMPLE (0.1 PERCENT) REPEATABLE (0)
    GROUP BY ALL
    HAVING count(*) >= 50
),
in_ranges AS (
    SELECT /*+ REPARTITION_BY_RANGE(created_at, received_at, anonymous_id, context_device_id) */ *
    FROM (
        SELECT /*+ BROADCAST(floods) */ * EXCEPT (event)
        FROM (SELECT *, struct(*) AS event FROM events)
        LEFT ANTI JOIN (SELECT struct(*) AS event FROM floods) AS floods USING (event)
        UNION ALL
        SELECT * FROM floods
    )
),
numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                created_at, received_at, anonymous_id, context_device_id, business_zoned,
                context_app_version, context_os_name, event_name
            ORDER BY created_at
        ) AS copy_no
    FROM in_ranges
),
different_events AS (
    SELECT * EXCEPT (copy_no) FROM numbered WHERE copy_no = 1
)
SELECT
    *,
    row_hash(
        anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
        event_name, received_at, created_at
    )
FROM different_events;
