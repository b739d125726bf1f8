SELECT snapshot_id, pollution_accumulation_idx, ventilation_idx, humidity_pm25_interaction,
    uv_o3_interaction
FROM _snapshot_features
