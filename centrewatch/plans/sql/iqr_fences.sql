SELECT state, metric, p25, p75, iqr, lower_fence, upper_fence FROM {{_state_baselines}}
