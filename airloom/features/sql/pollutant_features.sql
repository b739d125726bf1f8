SELECT snapshot_id, aqi, dominant_poll, COLUMNS('_iaqi$'), aqi_cat_ordinal, aqi_cat_label
FROM _snapshot_features
