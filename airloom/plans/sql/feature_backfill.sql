SELECT * FROM _feature_rows
