SELECT *, array_to_string(tags, ', ') AS issues
FROM (SELECT *, list_filter([CASE WHEN is_ghost_pattern THEN 'Ghost Pattern' END,
                             CASE WHEN deviation_score > 2 THEN 'High Baseline Deviation' END,
                             CASE WHEN ratio_score > 2 THEN 'Unusual Adult/Child Ratio' END], lambda x: x IS NOT NULL) AS tags
      FROM {{score_operations}})
