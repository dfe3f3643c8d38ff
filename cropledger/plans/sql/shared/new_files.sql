SELECT * FROM {{screened_files}} SEMI JOIN {{readable_files}} USING (path) WHERE status = 'accepted'
