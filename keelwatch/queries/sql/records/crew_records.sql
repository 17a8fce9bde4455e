SELECT * FROM crew_listings WHERE crew_member_id IS NOT NULL
