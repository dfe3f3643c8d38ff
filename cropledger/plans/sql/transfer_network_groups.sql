WITH RECURSIVE named AS (
    SELECT DISTINCT trim(replace(farm, '农场', ''), {{spaces}}) AS farm,
           trim(replace(CASE sheet WHEN 5 THEN premium_origin WHEN 7 THEN standard_origin
                                   WHEN 10 THEN premium_destination
                                   WHEN 12 THEN standard_destination END, '农场', ''),
                {{spaces}}) AS partner
    FROM movements
), links AS MATERIALIZED (
    SELECT * FROM (SELECT farm, partner FROM named UNION SELECT partner, farm FROM named)
    WHERE farm != '' AND partner != '' AND farm != partner
), reach (farm, member) AS (
    SELECT farm, farm
    FROM (SELECT farm FROM named WHERE farm != '' UNION SELECT farm FROM links)
    UNION
    SELECT reach.farm, links.partner FROM reach JOIN links ON links.farm = reach.member
)
SELECT farm, min(member) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.farm = reach.farm) AS partner_count
FROM reach
GROUP BY farm
