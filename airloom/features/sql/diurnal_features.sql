SELECT snapshot_id, temp_range_c, temp_variance, wind_variance, humidity_range, humidity_variance
FROM _snapshot_features
