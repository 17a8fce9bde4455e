SELECT * EXCLUDE (accepted) FROM crew_listings WHERE fetched_at >= '2026-05-30'
