SELECT gear_id, brand_name AS brand, model_name AS model, name AS gear_name, is_primary, retired AS is_retired
FROM latest_gears
