SELECT * FROM {{decoded_rows}}
