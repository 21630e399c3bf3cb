WITH changes AS (
    SELECT *
    FROM (SELECT *, to_json((brand_name, model_name, name, is_primary, retired, weight, km)) AS state
          FROM gear_readings)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY gear_id ORDER BY snapshot_at)
)
SELECT gear_id, (row_number() OVER in_order)::INT AS version_no, snapshot_at AS valid_from,
       lead(snapshot_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
       brand_name AS brand, model_name AS model, name AS gear_name, is_primary, retired AS is_retired,
       weight AS weight_kg, km::DOUBLE AS distance_km
FROM changes
WINDOW in_order AS (PARTITION BY gear_id ORDER BY snapshot_at)
