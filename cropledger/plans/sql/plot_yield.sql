SELECT farm, upper(trim(h.plot, {{spaces}})) AS plot, product_code, min(report_date) AS first_date,
       max(report_date) AS last_date, count(DISTINCT report_date) AS picking_days,
       sum(h.harvest_kg) AS harvest_kg, sum(residue_kg) AS residue_kg,
       coalesce(sum(h.area) FILTER (h.area > 0), 0) AS area,
       sum(h.harvest_kg) FILTER (h.area > 0) / sum(h.area) FILTER (h.area > 0) AS kg_per_area
FROM {{current_harvest}} h
WHERE trim(h.plot, {{spaces}}) != ''
GROUP BY 1, 2, 3
