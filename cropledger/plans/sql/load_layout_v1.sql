SELECT * EXCLUDE (layout) FROM {{stored_cells}} WHERE layout = 'v1'
