SELECT row_id, upload_id, row_no, stamp, farm, product_code, filename AS sheet, t['plot'] AS plot,
       concat_ws('-', stamp[1:4], stamp[5:6], stamp[7:8]) AS harvest_date, t['picker'] AS picker,
       t['production_order'] AS production_order, q['harvest_kg'] AS harvest_kg,
       q['residue_kg'] AS residue_kg, q['area'] AS area
FROM {{facts}}
WHERE layout = 'v3' AND tag = 1
