-- Views that the statements share. Rounding goes through the decimal text of a double, so halves go away from zero.

CREATE VIEW activity_figures AS
SELECT *,
       start_date_time::DATE AS activity_date,
       CASE WHEN activity_date BETWEEN DATE '2023-01-01' AND DATE '2026-12-31' THEN activity_date END AS calendar_date,
       strftime(start_date_time, '%Y%m')::INT AS snapshot_month_key,
       CASE WHEN snapshot_month_key >= 202602 THEN 'Current' ELSE 'Historical' END AS snapshot_type,
       snapshot_month_key || '-' || snapshot_type AS snapshot_id,
       (distance_m / 1000)::VARCHAR::DECIMAL(28, 2) AS km,
       (moving_time_s / 60)::VARCHAR::DECIMAL(28, 2) AS mins,
       round(elevation_gain_m) AS gain,
       CASE WHEN moving_time_s > 0 THEN round(elevation_gain_m / moving_time_s * 3600) ELSE 0 END AS vam
FROM staged_activities;

CREATE VIEW categorized AS
SELECT a.*, coalesce(c.sport_category, 'Others') AS sport_category
FROM activity_figures a LEFT JOIN sport_categories c USING (sport_type);

CREATE VIEW gear_readings AS
SELECT DISTINCT *, (distance / 1000)::VARCHAR::DECIMAL(28, 2) AS km FROM gear_snapshots;

CREATE VIEW latest_gears AS
SELECT * FROM gear_readings QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY gear_id);

CREATE VIEW wear_log AS
SELECT *,
       strftime(ingested_at, '%Y%m')::INT AS snapshot_month_key,
       snapshot_month_key || '-' || snapshot_type AS snapshot_id
FROM (
    SELECT gear_id, km, min(snapshot_at) AS ingested_at, first(weight ORDER BY snapshot_at) AS weight_kg,
           CASE WHEN min(snapshot_at) = max(min(snapshot_at)) OVER (PARTITION BY gear_id)
                THEN 'Current' ELSE 'Historical' END AS snapshot_type
    FROM gear_readings GROUP BY gear_id, km
);

CREATE VIEW latest_records AS
SELECT id AS activity_id, athlete_id, external_id,
       CASE WHEN strftime(try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = start_date_local
            THEN try_strptime(start_date_local, '%Y-%m-%dT%H:%M:%SZ') END AS start_date_time,
       timezone, name AS activity_name, sport_type, distance AS distance_m, moving_time AS moving_time_s,
       elapsed_time AS elapsed_time_s, total_elevation_gain AS elevation_gain_m, average_speed AS avg_speed_ms,
       average_heartrate AS avg_heart_rate, max_heartrate AS max_heart_rate, average_watts AS avg_power,
       commute AS is_commute, gear_id, device_name AS device, workout_type, snapshot_at AS last_updated
FROM activity_snapshots
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC, record_no DESC) = 1;

CREATE VIEW merged_activities AS
SELECT * EXCLUDE (is_record)
FROM (
    SELECT *, true AS is_record FROM latest_records
    UNION ALL BY NAME
    SELECT *, false AS is_record FROM staged_activities
)
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY last_updated DESC, is_record DESC) = 1;

CREATE VIEW changed_records AS
SELECT * EXCLUDE (last_updated) FROM merged_activities
EXCEPT
SELECT * EXCLUDE (last_updated) FROM staged_activities;

CREATE VIEW judged_files AS
SELECT *,
       CASE WHEN strftime(try_strptime(stamp, '%Y%m%d_%H%M%S'), '%Y%m%d_%H%M%S') = stamp
            THEN try_strptime(stamp, '%Y%m%d_%H%M%S') END AS snapshot_at,
       CASE WHEN json_valid(content) THEN content::JSON END AS document,
       CASE WHEN snapshot_at IS NULL THEN 'bad_name'
            WHEN content IS NULL OR regexp_full_match(content, '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document) <> CASE kind WHEN 'gear' THEN 'OBJECT' ELSE 'ARRAY' END THEN 'wrong_shape'
            WHEN kind = 'activity' AND NOT list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'wrong_shape'
            WHEN kind = 'gear' AND json_type(document, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
            WHEN kind = 'gear' AND (document ->> '$.id') = '' THEN 'no_id'
       END AS reason
FROM (
    SELECT 'activity' AS kind, *, regexp_extract(file_name, '^activities_full_history_(\d{8}_\d{6})\.json$', 1) AS stamp
    FROM activity_files
    UNION ALL
    SELECT 'gear', *, regexp_extract(file_name, '(?s)^gear_.*_(\d{8}_\d{6})\.json$', 1) FROM gear_files
);

CREATE VIEW file_objects AS
SELECT kind, file_id, athlete_id, snapshot_at, generate_subscripts(items, 1)::INT AS element_no, unnest(items) AS item
FROM (
    SELECT *, CASE kind WHEN 'gear' THEN [document] ELSE json_extract(document, '$[*]') END AS items
    FROM judged_files WHERE reason IS NULL
);

CREATE VIEW file_values AS
SELECT * EXCLUDE (item),
       CASE json_type(item, path)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(item, path)) END AS value_type,
       json_extract_string(item, path) AS raw,
       CASE WHEN value_type = 'string' THEN raw END AS as_text,
       CASE WHEN regexp_full_match(raw, '-?\d+') THEN try_cast(raw AS BIGINT) END AS as_long,
       try_cast(as_long AS INT) AS as_int,
       CASE WHEN value_type = 'number' OR regexp_full_match(raw, '-?\d+(\.\d+)?')
            THEN try_cast(raw AS DOUBLE) END AS as_double,
       CASE raw WHEN 'true' THEN true WHEN 'false' THEN false END AS as_flag,
       CASE WHEN strftime(try_strptime(as_text, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = as_text
            THEN try_strptime(as_text, '%Y-%m-%dT%H:%M:%SZ') END AS as_time
FROM (SELECT *, '$."' || field || '"' AS path FROM (SELECT *, unnest(json_keys(item)) AS field FROM file_objects));

CREATE VIEW file_activities AS
SELECT max(as_long) FILTER (field = 'id') AS activity_id,
       athlete_id,
       max(as_text) FILTER (field = 'external_id') AS external_id,
       max(as_time) FILTER (field = 'start_date_local') AS start_date_time,
       max(as_text) FILTER (field = 'timezone') AS timezone,
       max(as_text) FILTER (field = 'name') AS activity_name,
       max(as_text) FILTER (field = 'sport_type') AS sport_type,
       max(as_double) FILTER (field = 'distance') AS distance_m,
       max(as_int) FILTER (field = 'moving_time') AS moving_time_s,
       max(as_int) FILTER (field = 'elapsed_time') AS elapsed_time_s,
       max(as_double) FILTER (field = 'total_elevation_gain') AS elevation_gain_m,
       max(as_double) FILTER (field = 'average_speed') AS avg_speed_ms,
       max(as_double) FILTER (field = 'average_heartrate') AS avg_heart_rate,
       max(as_double) FILTER (field = 'max_heartrate') AS max_heart_rate,
       max(as_double) FILTER (field = 'average_watts') AS avg_power,
       max(as_flag) FILTER (field = 'commute') AS is_commute,
       max(as_text) FILTER (field = 'gear_id') AS gear_id,
       max(as_text) FILTER (field = 'device_name') AS device,
       max(as_int) FILTER (field = 'workout_type') AS workout_type,
       snapshot_at AS last_updated
FROM file_values
WHERE kind = 'activity'
GROUP BY file_id, element_no, athlete_id, snapshot_at
HAVING activity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY snapshot_at DESC, file_id DESC, element_no DESC) = 1;

CREATE VIEW file_gear_states AS
SELECT file_id,
       max(as_text) FILTER (field = 'id') AS gear_id,
       max(as_text) FILTER (field = 'brand_name') AS brand,
       max(as_text) FILTER (field = 'model_name') AS model,
       max(as_text) FILTER (field = 'name') AS gear_name,
       max(as_flag) FILTER (field = 'primary') AS is_primary,
       max(as_flag) FILTER (field = 'retired') AS is_retired,
       (max(as_double) FILTER (field = 'distance') / 1000)::VARCHAR::DECIMAL(28, 2)::DOUBLE AS distance_km,
       max(as_double) FILTER (field = 'weight') AS weight_kg,
       snapshot_at AS ingested_at
FROM file_values
WHERE kind = 'gear'
GROUP BY file_id, snapshot_at
QUALIFY row_number() OVER (PARTITION BY gear_id, distance_km ORDER BY snapshot_at, file_id) = 1;
