SELECT table_name, replace(namespace, '_dev', '') AS namespace, materialization, row_count FROM refresh_models
