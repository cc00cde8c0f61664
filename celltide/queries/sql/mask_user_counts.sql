SELECT * REPLACE ((sign(active_ue_count) * ((abs(active_ue_count) + 5) // 10 * 10))::INT
                  AS active_ue_count)
FROM pm_history
