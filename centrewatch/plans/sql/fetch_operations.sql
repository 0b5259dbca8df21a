SELECT * FROM operations ORDER BY date, state, id
