SELECT cell_id, collection_timestamp, venue_type, dl_prb_utilization_pct,
       round((CASE venue_type WHEN 'Dense Urban' THEN 62 WHEN 'Urban' THEN 45
                  WHEN 'Special Venue' THEN 40 WHEN 'Suburban' THEN 28 ELSE 12 END
              * (0.55 + 0.45 * sin(pi() * (hour(collection_timestamp) - 4) / 20))
              * [0.88, 1, 1, 1, 0.88, 0.72, 0.72][isodow(collection_timestamp)]
             )::DECIMAL(18, 9), 2)::DOUBLE AS expected_load,
       dl_prb_utilization_pct / expected_load AS load_ratio
FROM ({{on_air_rows}}) JOIN topology USING (cell_id)
