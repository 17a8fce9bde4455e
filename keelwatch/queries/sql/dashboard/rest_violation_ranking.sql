SELECT crew_name, vessel_name, count(*) AS violations,
       sum(deficit_hours)::DECIMAL(15, 2) AS total_deficit
FROM report_rest_violations
GROUP BY ALL
