SELECT snapshot_id, COLUMNS('^target_') FROM _snapshot_features
