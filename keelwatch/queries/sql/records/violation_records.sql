SELECT *, printf('%.2f', rested)::DOUBLE AS actual, printf('%.2f', 10 - rested)::DOUBLE AS deficit,
       CASE WHEN 10 - rested < 1 THEN 'minor' WHEN 10 - rested < 2 THEN 'major'
            ELSE 'critical' END AS severity,
       period_date IS NOT NULL AND abs(actual) < 1000 AND deficit < 1000
           AND crew_member_id IN (SELECT crew_member_id FROM crew_records WHERE accepted)
           AS accepted
FROM rest_records
WHERE rested < 10
