SELECT snapshot_id, gear_id, ingested_at, ingested_at::DATE AS ingested_date, snapshot_type, snapshot_month_key,
       km::DOUBLE AS distance_km, weight_kg
FROM wear_log
