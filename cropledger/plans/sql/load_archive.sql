SELECT * FROM {{archive_accounts}}
