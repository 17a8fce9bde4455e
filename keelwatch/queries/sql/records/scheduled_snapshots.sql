-- Under each schedule, the KPIs after each day's last load. A parent counts from its own load on.
WITH days AS (
    SELECT schedule, loaded_at::DATE AS kpi_date, max(loaded_at) AS clock
    FROM load_schedules GROUP BY ALL
), hulls AS (
    SELECT schedule, vessel_id, min(loaded_at) AS vessel_since
    FROM vessel_records JOIN load_schedules USING (fetched_at) GROUP BY ALL
), machines AS (
    SELECT schedule, component_id, min(loaded_at) AS component_since
    FROM component_records JOIN load_schedules USING (fetched_at) NATURAL JOIN hulls
    WHERE vessel_since <= loaded_at GROUP BY ALL
), postings AS (
    SELECT schedule, crew_member_id, vessel_id, loaded_at, seq
    FROM crew_records JOIN load_schedules USING (fetched_at) NATURAL LEFT JOIN hulls
    WHERE vessel_id IS NULL OR vessel_since <= loaded_at
), readings AS (
    SELECT schedule, component_id, recorded_at, vessel_id, hours_value, loaded_at
    FROM reading_records JOIN load_schedules USING (fetched_at)
    NATURAL JOIN hulls NATURAL JOIN machines
    WHERE accepted AND greatest(vessel_since, component_since) <= loaded_at
    QUALIFY row_number() OVER (
        PARTITION BY schedule, component_id, recorded_at ORDER BY loaded_at, seq) = 1
), offered_deltas AS (
    SELECT schedule, component_id, recorded_at, offered_at,
           try_cast(hours_value - lag(hours_value) OVER (
               PARTITION BY schedule, offered_at, component_id ORDER BY recorded_at
           ) AS DECIMAL(8, 2)) AS offered
    FROM readings
    NATURAL JOIN (SELECT DISTINCT schedule, loaded_at AS offered_at FROM readings)
    WHERE loaded_at <= offered_at
), deltas AS (
    SELECT schedule, component_id, recorded_at, arg_min(offered, offered_at) AS delta,
           min(offered_at) AS filled_at
    FROM offered_deltas WHERE offered IS NOT NULL GROUP BY ALL
), fleet AS (
    SELECT schedule, kpi_date, vessel_id, last(name ORDER BY loaded_at, seq) AS vessel_name
    FROM vessel_records JOIN load_schedules USING (fetched_at) NATURAL JOIN days
    WHERE loaded_at <= clock GROUP BY ALL
), members AS (
    SELECT schedule, kpi_date, crew_member_id, last(vessel_id ORDER BY loaded_at, seq) AS vessel_id,
           min(loaded_at) AS member_since
    FROM postings NATURAL JOIN days WHERE loaded_at <= clock GROUP BY ALL
), violations AS (
    SELECT DISTINCT schedule, kpi_date, crew_member_id, period_date, members.vessel_id
    FROM violation_records JOIN load_schedules USING (fetched_at) NATURAL JOIN days
    JOIN members USING (schedule, kpi_date, crew_member_id)
    WHERE accepted AND loaded_at BETWEEN member_since AND clock AND period_date >= kpi_date - 30
), statuses AS (
    SELECT 'job' AS kind, [job_id] AS id, seq, fetched_at, accepted, vessel_id, status
        FROM job_records
    UNION ALL SELECT 'certificate', [cert_id], seq, fetched_at, accepted, vessel_id, status
        FROM certificate_records
    UNION ALL SELECT 'report', [report_id], seq, fetched_at, accepted, vessel_id, status
        FROM qhse_records
    UNION ALL SELECT 'shortage', [part_id, vessel_id], seq, fetched_at, accepted, vessel_id,
        below_minimum::VARCHAR FROM stock_records
), facts AS (
    SELECT schedule, kpi_date, first(vessel_id ORDER BY loaded_at, seq) AS vessel_id,
           kind || ' ' || last(status ORDER BY loaded_at, seq) AS fact
    FROM statuses JOIN load_schedules USING (fetched_at) NATURAL JOIN hulls NATURAL JOIN days
    WHERE accepted AND loaded_at BETWEEN vessel_since AND clock
    GROUP BY schedule, kpi_date, kind, id
    UNION ALL SELECT schedule, kpi_date, vessel_id, 'member' FROM members
    UNION ALL SELECT schedule, kpi_date, vessel_id, 'violation' FROM violations
    UNION ALL BY NAME
    SELECT schedule, kpi_date, vessel_id, arg_max(hours_value, recorded_at) AS newest,
           sum(delta) FILTER (filled_at <= clock AND recorded_at >= clock - INTERVAL 7 DAY)
               AS recent
    FROM readings NATURAL LEFT JOIN deltas NATURAL JOIN days
    WHERE loaded_at <= clock
    GROUP BY schedule, kpi_date, vessel_id, component_id
)
SELECT schedule, vessel_id, vessel_name, kpi_date,
       coalesce(sum(newest), 0)::DECIMAL(20, 2) AS engine_hours_total,
       coalesce(sum(recent), 0)::DECIMAL(20, 2) AS engine_hours_last_7d,
       count(*) FILTER (fact = 'job open') AS jobs_open,
       count(*) FILTER (fact = 'job overdue') AS jobs_overdue,
       count(*) FILTER (fact = 'certificate valid') AS certs_valid,
       count(*) FILTER (fact = 'certificate expiring_soon') AS certs_expiring_30d,
       count(*) FILTER (fact = 'certificate critical') AS certs_expiring_7d,
       count(*) FILTER (fact = 'certificate expired') AS certs_expired,
       count(*) FILTER (fact = 'violation') AS rest_violations_30d,
       count(*) FILTER (fact = 'member') AS crew_onboard,
       count(*) FILTER (fact = 'shortage true') AS parts_below_min,
       count(*) FILTER (fact IN ('report open', 'report due_soon')) AS qhse_open,
       count(*) FILTER (fact = 'report overdue') AS qhse_overdue
FROM fleet LEFT JOIN facts USING (schedule, kpi_date, vessel_id)
GROUP BY ALL
