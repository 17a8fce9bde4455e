SELECT * EXCLUDE (schedule) FROM scheduled_snapshots WHERE schedule = 'run by run'
