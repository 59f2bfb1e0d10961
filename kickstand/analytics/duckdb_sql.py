"""Reference DuckDB SQL implementations of the exact analyses, not optimized for scale.

Each query uses windows and joins over entire sequences where the Spark jobs use slices and spans.
The tests run both implementations and assert that they return the same rows.
"""

KEYED_EVENTS = """
keyed AS (
    SELECT *, lower(anonymous_id) AS user_key, lower(context_device_id) AS device_key,
        coalesce(regexp_matches(event_name, 'Ride Started|Ride Done|Rating Screen'), false)
            AS books,
        coalesce(contains(event_name, 'Ride Done'), false) AS is_ride,
        coalesce(event_name = 'Application Opened', false) AS is_open,
        coalesce(event_name = 'Ride Started - Successful', false) AS is_start,
        coalesce(event_name = 'Ride Done - Successful', false) AS is_done,
        epoch_us(created_at) AS us
    FROM mobile_events
)"""

NUMBERED_EVENTS = f"""{KEYED_EVENTS},
placed AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY user_key, device_key) AS seq,
        row_number() OVER in_order AS n, us - lag(us) OVER in_order AS pause
    FROM keyed
    WINDOW in_order AS (
        PARTITION BY user_key, device_key
        ORDER BY created_at, received_at, event_name, anonymous_id, business_zoned,
            context_app_version, context_device_id, context_os_name)
),
e AS MATERIALIZED (
    SELECT *, count(*) FILTER (pause >= 899500000) OVER (PARTITION BY seq ORDER BY n) AS sess_count
    FROM placed
)"""

SESSIONS = f"""{NUMBERED_EVENTS},
s AS MATERIALIZED (
    SELECT seq, user_key, device_key, sess_count, min(n) AS first_n, max(n) AS last_n,
        min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events,
        count(*) FILTER (is_ride) AS rides, bool_or(books) AS booked,
        if(bool_or(books), 'Y', 'N') AS succesful_booking,
        first(business_zoned ORDER BY created_at, business_zoned)
            FILTER (business_zoned IS NOT NULL) AS zone,
        coalesce(list(event_name ORDER BY n) FILTER (event_name IS NOT NULL), []) AS names
    FROM e GROUP BY ALL
)"""

RIDES = f"""{NUMBERED_EVENTS},
markers AS (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY n) AS m
    FROM e WHERE is_start OR is_done
),
rides AS MATERIALIZED (
    SELECT a.seq, a.user_key, a.device_key, a.business_zoned, a.n AS start_n, b.n AS done_n,
        a.created_at AS started_at, b.created_at AS done_at, b.us - a.us AS duration_us
    FROM markers a JOIN markers b ON a.seq = b.seq AND b.m = a.m + 1
    WHERE a.is_start AND b.is_done
)"""

ANCHORED_EVENTS = f"""{NUMBERED_EVENTS},
pointing AS (
    SELECT *, CASE
        WHEN is_start THEN max(n) FILTER (is_open OR is_start OR n = 1) OVER earlier
        WHEN is_done THEN max(n) FILTER (is_start OR is_done OR n = 1) OVER earlier
    END AS anchor_n
    FROM e
    WINDOW earlier AS (
        PARTITION BY seq ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
anchored AS (
    SELECT p.*, a.event_name AS preceeding_event, p.us - a.us AS event_interval_us,
        p.n - a.n - 1 AS events_between, p.sess_count = a.sess_count AS same_session
    FROM pointing p LEFT JOIN e a ON a.seq = p.seq AND a.n = p.anchor_n
)"""

CLUSTERS = f"""RECURSIVE {KEYED_EVENTS},
ids AS (
    SELECT nullif(user_key, '') AS u, nullif(device_key, '') AS d, created_at, us, books FROM keyed
),
links AS (SELECT DISTINCT u, d FROM ids WHERE u IS NOT NULL),
neighbours AS (SELECT DISTINCT a.u, b.u AS v FROM links a JOIN links b USING (d)),
reach(u, v) AS (
    SELECT u, u FROM links
    UNION SELECT reach.u, neighbours.v FROM reach JOIN neighbours ON neighbours.u = reach.v
),
clusters AS (SELECT u, min(v) AS cluster_key FROM reach GROUP BY u)"""

SESSIONS_SIMPLE = f"""WITH {NUMBERED_EVENTS}
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
    event_name, received_at, created_at,
    coalesce((pause + 500000) // 60000000, 0)::INTEGER AS minute_diff_between_events,
    count(*) FILTER (is_ride) OVER (PARTITION BY seq ORDER BY n) AS running_ride_count, sess_count,
    if(bool_or(books) OVER (PARTITION BY seq, sess_count), 'Y', 'N') AS succesful_booking
FROM e"""

SESSIONS_EXTENDED = f"""WITH {ANCHORED_EVENTS}
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
    created_at,
    count(*) FILTER (is_ride) OVER (PARTITION BY seq ORDER BY n) AS running_ride_count, sess_count,
    if(bool_or(books) OVER (PARTITION BY seq, sess_count), 'Y', 'N') AS succesful_booking,
    preceeding_event, event_name, event_interval_us
FROM anchored"""

MARKER_BLOCKS = f"""WITH {NUMBERED_EVENTS},
blocks AS (
    SELECT *, nullif(count(*) FILTER (is_open OR is_start) OVER so_far, 0) AS open_block,
        nullif(count(*) FILTER (is_start OR is_done) OVER so_far, 0) AS ride_block,
        max(n) FILTER (is_open OR is_start OR n = 1) OVER so_far AS open_n,
        max(n) FILTER (is_start OR is_done OR n = 1) OVER so_far AS ride_n
    FROM e WINDOW so_far AS (PARTITION BY seq ORDER BY n)
)
SELECT b.user_key, b.device_key, b.created_at, b.event_name,
    open_block, o.event_name AS open_block_event, o.created_at AS open_block_start,
    ride_block, r.event_name AS ride_block_event, r.created_at AS ride_block_start
FROM blocks b
JOIN e o ON o.seq = b.seq AND o.n = open_n
JOIN e r ON r.seq = b.seq AND r.n = ride_n"""

SESSION_SUMMARY = f"""WITH {SESSIONS}
SELECT user_key, device_key, sess_count, session_start, session_end, events, rides,
    succesful_booking
FROM s"""

UNBOOKED_SESSIONS = f"""WITH {SESSIONS}
SELECT s.user_key, s.device_key, s.sess_count, session_start, session_end, events,
    e.event_name AS last_event, e.business_zoned AS last_zone
FROM s JOIN e ON e.seq = s.seq AND e.n = s.last_n
WHERE NOT booked"""

RIDE_AWARE_SESSIONS = f"""WITH {RIDES},
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM rides r
        WHERE r.seq = e.seq AND r.start_n < e.n AND e.n <= r.done_n AND duration_us <= 7200000000
    ) AS riding
    FROM e
),
cut AS (
    SELECT *, count(*) FILTER (pause >= 899500000 AND NOT riding)
        OVER (PARTITION BY seq ORDER BY n) AS trip
    FROM judged
)
SELECT user_key, device_key, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS events, count(*) FILTER (pause >= 899500000 AND riding) AS bridged_gaps,
    if(bool_or(books), 'Y', 'N') AS succesful_booking
FROM cut GROUP BY user_key, device_key, trip"""

SESSION_GAP_SWEEP = f"""WITH {NUMBERED_EVENTS},
cut AS (
    SELECT *, count(*) FILTER (pause >= gap_minutes::BIGINT * 60000000 - 500000)
        OVER (PARTITION BY gap_minutes, seq ORDER BY n) AS visit
    FROM (SELECT *, unnest([5, 10, 15, 30, 60, 360]) AS gap_minutes FROM e)
),
visits AS (
    SELECT gap_minutes, count(*) AS events, bool_or(books) AS booked, max(us) - min(us) AS length
    FROM cut GROUP BY gap_minutes, seq, visit
)
SELECT gap_minutes, count(*) AS sessions, count(*) FILTER (booked) AS booked_sessions,
    count(*) FILTER (events = 1) AS single_event_sessions, avg(length) / 1e6 AS mean_seconds
FROM visits GROUP BY gap_minutes"""

SESSIONS_CUSTOM_RULES = """
WITH paused AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM events WHERE ts IS NOT NULL
),
cut AS (
    SELECT *, count(*) FILTER (pause >= 21599500000)
        OVER (PARTITION BY user_id ORDER BY ts) AS sess_count
    FROM paused
)
SELECT user_id, sess_count, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    if(bool_or(contains(event_type, 'purchase')), 'Y', 'N') AS succesful_booking
FROM cut GROUP BY user_id, sess_count"""

SESSION_LENGTH_PERCENTILES = f"""WITH {SESSIONS},
weeks AS (
    SELECT date_trunc('week', session_start)::DATE AS week_start, succesful_booking,
        count(*) AS sessions,
        list_sort(list(epoch_us(session_end) - epoch_us(session_start))) AS lengths
    FROM s GROUP BY 1, 2
)
SELECT week_start, succesful_booking, sessions, lengths[(sessions * 50 + 99) // 100] AS p50_us,
    lengths[(sessions * 90 + 99) // 100] AS p90_us, lengths[(sessions * 99 + 99) // 100] AS p99_us
FROM weeks"""

OPEN_TO_START = f"""WITH {ANCHORED_EVENTS}
SELECT user_key, device_key, business_zoned, created_at AS started_at, preceeding_event,
    event_interval_us, events_between
FROM anchored WHERE is_start"""

START_TO_DONE = f"""WITH {ANCHORED_EVENTS}
SELECT user_key, device_key, business_zoned, created_at AS done_at, preceeding_event,
    event_interval_us, same_session
FROM anchored WHERE is_done"""

UNMATCHED_RIDE_EVENTS = f"""WITH {RIDES}
SELECT user_key, device_key, business_zoned, created_at,
    if(is_start, 'no_done', 'no_start') AS problem
FROM markers
ANTI JOIN (SELECT seq, unnest([start_n, done_n]) AS n FROM rides) USING (seq, n)"""

APP_OPEN_OUTCOMES = f"""WITH {NUMBERED_EVENTS},
attempts AS (
    SELECT *, count(*) FILTER (is_open) OVER (PARTITION BY seq ORDER BY n) AS open_no FROM e
),
answered AS (
    SELECT *, min(us) FILTER (is_start) OVER (PARTITION BY seq, open_no, sess_count) AS start_us
    FROM attempts
)
SELECT user_key, device_key, open_no, created_at AS opened_at,
    start_us IS NOT NULL AS led_to_ride, start_us - us AS wait_us
FROM answered WHERE is_open"""

DAILY_RIDES_PER_USER = f"""WITH {KEYED_EVENTS},
days AS (
    SELECT user_key, created_at::DATE AS ride_date, count(*) FILTER (is_start) AS rides_started,
        count(*) FILTER (is_done) AS rides_done
    FROM keyed WHERE is_start OR is_done GROUP BY 1, 2
)
SELECT *, (sum(rides_started) OVER (PARTITION BY user_key ORDER BY ride_date))::BIGINT
    AS started_to_date
FROM days"""

PEAK_CONCURRENT_RIDES = f"""WITH {RIDES},
starts AS (
    SELECT business_zoned AS zone, started_at, (
        SELECT count(*) FROM rides other
        WHERE other.business_zoned IS NOT DISTINCT FROM r.business_zoned
            AND other.started_at <= r.started_at AND r.started_at < other.done_at
    ) AS under_way
    FROM rides r WHERE duration_us > 0
)
SELECT zone, started_at::DATE AS ride_date, count(*) AS rides, max(under_way) AS peak_rides,
    first(started_at ORDER BY under_way DESC, started_at) AS peak_at
FROM starts GROUP BY 1, 2"""

SEARCH_OUTCOMES = f"""WITH {SESSIONS},
judged AS (
    SELECT *, CASE
        WHEN booked THEN 1
        WHEN list_contains(names, 'No Vehicle Nearby') THEN 2
        WHEN list_has_any(names, ['Map Viewed', 'Vehicle Selected']) THEN 3
        ELSE 4
    END AS outcome
    FROM s
)
SELECT zone, hour(session_start)::INTEGER AS hour_of_day, count(*) AS sessions,
    count(*) FILTER (outcome = 1) AS booked, count(*) FILTER (outcome = 2) AS none_nearby,
    count(*) FILTER (outcome = 3) AS looked_only, count(*) FILTER (outcome = 4) AS not_looking
FROM judged GROUP BY 1, 2"""

BOOKING_FLAG_AUDIT = f"""WITH {NUMBERED_EVENTS},
judged AS (
    SELECT min(created_at)::DATE AS session_date, CASE
        WHEN bool_or(is_start) THEN 1
        WHEN bool_or(regexp_matches(event_name, 'Ride Done|Rating Screen')) THEN 2
        WHEN bool_or(contains(event_name, 'Ride Started')) THEN 3
        ELSE 4
    END AS outcome
    FROM e GROUP BY seq, sess_count
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (outcome = 1) AS started,
    count(*) FILTER (outcome = 2) AS ending_only, count(*) FILTER (outcome = 3) AS attempt_only,
    count(*) FILTER (outcome = 4) AS unbooked
FROM judged GROUP BY 1"""

DAILY_BOOKING_RATE = f"""WITH {SESSIONS},
days AS (
    SELECT zone, session_start::DATE AS session_date, count(*) AS sessions,
        count(*) FILTER (booked) AS booked_sessions
    FROM s GROUP BY 1, 2
)
SELECT *, booked_sessions / sessions AS booking_rate, (
    SELECT sum(booked_sessions) / sum(sessions) FROM days other
    WHERE other.zone IS NOT DISTINCT FROM days.zone
        AND other.session_date BETWEEN days.session_date - 6 AND days.session_date
) AS booking_rate_7d
FROM days"""

BOOKING_RATE_BY_RELEASE = f"""WITH {SESSIONS}
SELECT CASE grouping(context_os_name, context_app_version)
        WHEN 0 THEN 'release' WHEN 1 THEN 'system' ELSE 'all' END AS level,
    context_os_name, context_app_version, count(*) AS sessions,
    count(*) FILTER (booked) AS booked_sessions,
    count(*) FILTER (list_contains(names, 'Ride Started - Failed')) AS failed_start_sessions,
    avg(booked::INTEGER) AS booking_rate
FROM s JOIN e ON e.seq = s.seq AND e.n = s.first_n
GROUP BY ROLLUP (context_os_name, context_app_version)"""

BOOKING_FUNNEL = f"""WITH RECURSIVE {NUMBERED_EVENTS},
stages(stage_no, stage_name) AS (
    VALUES (1, 'Application Opened'), (2, 'Vehicle Selected'), (3, 'Ride Started - Successful'),
        (4, 'Ride Done - Successful'), (5, 'Rating Screen')
),
reached(seq, sess_count, stage_no, us) AS (
    SELECT seq, sess_count, 1, min(us) FROM e WHERE is_open GROUP BY seq, sess_count
    UNION ALL
    SELECT e.seq, e.sess_count, stages.stage_no, min(e.us)
    FROM reached
    JOIN stages ON stages.stage_no = reached.stage_no + 1
    JOIN e ON e.seq = reached.seq AND e.sess_count = reached.sess_count
        AND e.event_name = stage_name AND e.us >= reached.us
    GROUP BY ALL
),
counts AS (
    SELECT stage_no, stage_name, count(us) AS sessions
    FROM stages LEFT JOIN reached USING (stage_no) GROUP BY ALL
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY stage_no), 0) AS share_of_previous
FROM counts"""

REBOOKING_AFTER_FAILURE = f"""WITH {SESSIONS}
SELECT s.user_key, s.device_key, s.session_start, s.session_end,
    min(b.session_start) AS next_booked_start,
    min(epoch_us(b.session_start) - epoch_us(s.session_end)) AS wait_us,
    min(b.sess_count - s.sess_count - 1) AS unbooked_between
FROM s LEFT JOIN (FROM s WHERE booked) b ON b.seq = s.seq AND b.sess_count > s.sess_count
WHERE NOT s.booked GROUP BY ALL"""

EVENT_TRANSITIONS = f"""WITH {SESSIONS},
moves AS (SELECT unnest(names) AS from_event, unnest(names[2:]) AS to_event, booked FROM s)
SELECT from_event, to_event, count(*) AS transitions, count(*) FILTER (NOT booked) AS in_unbooked,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM moves GROUP BY 1, 2"""

STEPS_TO_BOOKING = f"""WITH {NUMBERED_EVENTS},
goals AS (SELECT seq, sess_count, min(n) AS goal_n FROM e WHERE is_start GROUP BY ALL)
SELECT a.event_name AS from_event, b.event_name AS to_event, count(*) AS steps,
    list_sort(list(b.pause))[(count(*) + 1) // 2] AS median_us, max(b.pause) AS max_us
FROM goals g
JOIN e a ON a.seq = g.seq AND a.sess_count = g.sess_count AND a.n < goal_n
JOIN e b ON b.seq = a.seq AND b.n = a.n + 1
GROUP BY 1, 2"""

TOP_ABANDON_PATHS = f"""WITH {SESSIONS},
runs AS (
    SELECT seq, sess_count, n, event_name FROM e WHERE event_name IS NOT NULL
    QUALIFY event_name IS DISTINCT FROM
        lag(event_name) OVER (PARTITION BY seq, sess_count ORDER BY n)
),
endings AS (
    SELECT seq, sess_count, list_reverse(list(event_name ORDER BY n DESC)[:4]) AS path
    FROM runs GROUP BY seq, sess_count
),
counts AS (
    SELECT context_os_name, path, count(*) AS sessions
    FROM s JOIN endings USING (seq, sess_count) JOIN e ON e.seq = s.seq AND e.n = s.first_n
    WHERE NOT booked GROUP BY ALL
)
SELECT context_os_name,
    (row_number() OVER (PARTITION BY context_os_name ORDER BY sessions DESC, path))::INTEGER
        AS path_rank,
    path, sessions
FROM counts QUALIFY path_rank <= 20"""

FREQUENT_EVENT_SETS = f"""WITH RECURSIVE {SESSIONS},
held AS (SELECT seq, sess_count, booked, unnest(list_distinct(names)) AS name FROM s),
common AS (
    FROM held QUALIFY count(*) OVER (PARTITION BY name) * 20 >= (SELECT count(*) FROM s)
),
subsets(seq, sess_count, booked, event_names) AS (
    SELECT seq, sess_count, booked, [name] FROM common
    UNION ALL
    SELECT seq, sess_count, booked, list_append(event_names, name)
    FROM subsets JOIN common USING (seq, sess_count, booked)
    WHERE len(event_names) < 4 AND name > event_names[-1]
)
SELECT event_names, count(*) AS sessions, count(*) FILTER (booked) AS booked_sessions
FROM subsets GROUP BY 1 HAVING count(*) * 20 >= (SELECT count(*) FROM s)"""

USER_PROFILES = f"""WITH {NUMBERED_EVENTS},
zoned AS (SELECT *, count(*) OVER (PARTITION BY user_key, business_zoned) AS zone_events FROM e)
SELECT user_key, count(DISTINCT device_key) AS devices, min(created_at) AS first_seen,
    max(created_at) AS last_seen, count(DISTINCT created_at::DATE) AS active_days,
    count(DISTINCT (seq, sess_count)) AS sessions,
    count(DISTINCT (seq, sess_count)) FILTER (books) AS booked_sessions,
    count(*) FILTER (is_ride) AS rides,
    first(business_zoned ORDER BY zone_events DESC, business_zoned)
        FILTER (business_zoned IS NOT NULL) AS home_zone
FROM zoned WHERE user_key IS NOT NULL GROUP BY 1"""

WEEKLY_RETENTION = f"""WITH {KEYED_EVENTS},
weeks AS (
    SELECT user_key, date_trunc('week', created_at)::DATE AS week, bool_or(is_start) AS rode
    FROM keyed WHERE user_key IS NOT NULL GROUP BY 1, 2
),
firsts AS (
    SELECT user_key, min(week) AS cohort_week, arg_min(rode, week) AS rode_first_week
    FROM weeks GROUP BY 1
),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, rode_first_week) AS cohort_users FROM firsts
)
SELECT cohort_week, rode_first_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
    cohort_users, count(*) AS active_users, count(*) FILTER (rode) AS riding_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_key) GROUP BY 1, 2, 3, 4"""

IDENTITY_CLUSTERS = f"""WITH {CLUSTERS},
sizes AS (
    SELECT cluster_key, count(DISTINCT u) AS cluster_users, count(DISTINCT d) AS cluster_devices
    FROM clusters JOIN links USING (u) GROUP BY 1
)
SELECT u AS user_key, cluster_key, cluster_users, cluster_devices
FROM clusters JOIN sizes USING (cluster_key)"""

CROSS_DEVICE_SESSIONS = f"""WITH {CLUSTERS},
device_clusters AS (SELECT DISTINCT d, cluster_key FROM clusters JOIN links USING (u)),
owned AS (
    SELECT ids.*, coalesce(c.cluster_key, dc.cluster_key) AS cluster_key
    FROM ids LEFT JOIN clusters c USING (u) LEFT JOIN device_clusters dc USING (d)
),
paused AS (
    SELECT *, us - lag(us) OVER (PARTITION BY cluster_key ORDER BY us) AS pause
    FROM owned WHERE cluster_key IS NOT NULL
),
cut AS (
    SELECT *, count(*) FILTER (pause >= 899500000)
        OVER (PARTITION BY cluster_key ORDER BY us) AS visit
    FROM paused
)
SELECT cluster_key, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS events, count(DISTINCT u) AS users, count(DISTINCT d) AS devices,
    if(bool_or(books), 'Y', 'N') AS succesful_booking
FROM cut GROUP BY cluster_key, visit"""

EVENT_NAME_SEARCH = r"""
WITH worded AS (
    SELECT *, list_transform(
        regexp_extract_all(event_name, '[\p{L}\p{Nd}]+'), lambda word: lower(word)) AS words
    FROM mobile_events
)
SELECT 'ride_failures' AS search_name, * EXCLUDE (words)
FROM worded WHERE list_has_all(words, ['ride', 'failed'])
UNION ALL
SELECT 'feedback', * EXCLUDE (words) FROM worded WHERE list_has_any(words, ['rating', 'help'])
UNION ALL
SELECT 'other_ride_events', * EXCLUDE (words)
FROM worded
WHERE list_contains(words, 'ride') AND NOT list_has_any(words, ['successful', 'failed'])"""
