SELECT fields[1].text AS site_id, fields[2].text AS cell_id, fields[3].text AS enb_id,
       fields[4].text AS market, fields[5].number AS latitude, fields[6].number AS longitude,
       fields[7].whole AS sector_azimuth_degrees, fields[8].number::FLOAT AS antenna_height_m,
       fields[9].text AS carrier_technology, fields[10].text AS carrier_band,
       fields[11].number::FLOAT AS max_dl_capacity_mbps, fields[12].text AS venue_type,
       fields[13].text AS special_venue_id, fields[14].text AS cluster
FROM ({{csv_lines}})
WHERE folder = 'topology'
