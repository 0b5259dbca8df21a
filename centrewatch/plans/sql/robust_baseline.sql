SELECT state, metric, robust_avg, std, rows, kept_rows FROM {{_state_baselines}}
