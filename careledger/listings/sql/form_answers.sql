-- Live answers under their forms.
SELECT * EXCLUDE (obs_datetime) FROM (${live_answers})
