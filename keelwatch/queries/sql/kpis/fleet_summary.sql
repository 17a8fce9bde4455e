SELECT IF(grouping(vessel_name) = 1, 'fleet', 'vessel') AS scope, vessel_name,
       count(vessel_id) AS vessels,
       trunc(coalesce(sum(engine_hours_total), 0))::BIGINT AS engine_hours,
       coalesce(sum(jobs_overdue), 0)::BIGINT AS jobs_overdue,
       coalesce(sum(certs_expired), 0)::BIGINT AS certs_expired,
       coalesce(sum(certs_expiring_7d + certs_expired), 0)::BIGINT AS certs_critical,
       coalesce(sum(rest_violations_30d), 0)::BIGINT AS rest_violations_30d,
       coalesce(sum(qhse_overdue), 0)::BIGINT AS qhse_overdue,
       coalesce(sum(parts_below_min), 0)::BIGINT AS parts_below_min,
       coalesce(sum(crew_onboard), 0)::BIGINT AS crew_onboard,
       count(*) FILTER (status = 'active') AS voyages_active,
       count(*) FILTER (contract_end <= '2026-06-29') AS contracts_expiring
FROM (
    SELECT * FROM kpi_vessel_daily
    UNION ALL BY NAME SELECT vessel_name, status FROM report_voyages
    UNION ALL BY NAME SELECT vessel_name, contract_end FROM report_crew_contracts
)
GROUP BY ROLLUP (vessel_name)
HAVING grouping(vessel_name) = 1 OR vessel_name IS NOT NULL
