SELECT market, count(*) AS cell_sectors, count(DISTINCT site_id) AS sites,
       count(special_venue_id) AS venue_cells, count(DISTINCT carrier_technology) AS tech_types
FROM topology
GROUP BY market
