SELECT trim(replace(if(sheet = 5, premium_origin, standard_origin), '农场', ''), {{spaces}}) AS origin,
       farm AS destination, if(sheet = 5, 'premium', 'standard') AS grade, product_code,
       report_date, coalesce(if(sheet = 5, premium_transfer_in, standard_transfer_in), 0) AS kg,
       transfer_loss
FROM {{current_movements}}
WHERE sheet IN (5, 7)
