SELECT id, state, state_avg_enrol_adult, state_std_enrol_adult, state_avg_enrol_child, state_std_enrol_child,
       state_avg_bio_update, state_std_bio_update
FROM {{score_operations}}
