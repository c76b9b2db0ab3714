SELECT * FROM @usage_by_model
