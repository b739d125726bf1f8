SELECT snapshot_id, heat_index_c, wind_chill_c, apparent_temp_delta FROM _snapshot_features
