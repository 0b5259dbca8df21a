WITH s AS {{score_operations}}
SELECT 'ratio' AS factor, CAST(count(*) FILTER (WHERE ratio_score > 2) AS BIGINT) AS rows, 30 AS points FROM s
UNION ALL SELECT 'ghost', CAST(count(*) FILTER (WHERE is_ghost_pattern) AS BIGINT), 40 FROM s
UNION ALL SELECT 'deviation', CAST(count(*) FILTER (WHERE deviation_score > 2) AS BIGINT), 30 FROM s
UNION ALL SELECT 'activity', CAST(count(*) FILTER (WHERE abs(activity_z_score) > 2) AS BIGINT), 20 FROM s
UNION ALL SELECT 'zero_child', CAST(count(*) FILTER (WHERE enrol_adult > 100 AND enrol_child = 0) AS BIGINT), 15 FROM s
