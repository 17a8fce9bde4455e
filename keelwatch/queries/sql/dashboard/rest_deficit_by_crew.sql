SELECT * FROM rest_violation_ranking WHERE crew_name IS NOT NULL AND vessel_name IS NOT NULL
