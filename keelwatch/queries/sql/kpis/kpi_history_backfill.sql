WITH week AS (SELECT DATE '2026-05-24' + n::INT AS kpi_date FROM range(7) AS t(n)),
fleet AS (
    SELECT kpi_date, vessel_id, arg_max_null(name, seq) AS vessel_name
    FROM vessel_records JOIN week ON fetched_at::DATE <= kpi_date
    GROUP BY ALL
), members AS (
    SELECT kpi_date, crew_member_id, arg_max_null(vessel_id, seq) AS vessel_id
    FROM crew_records JOIN week ON accepted AND fetched_at::DATE <= kpi_date
    GROUP BY ALL
), readings AS (
    SELECT kpi_date, component_id, recorded_at, arg_min(vessel_id, seq) AS vessel_id,
           arg_min(hours_value, seq) AS hours_value
    FROM reading_records JOIN week ON accepted AND fetched_at::DATE <= kpi_date
    GROUP BY ALL
), violations AS (
    SELECT DISTINCT kpi_date, crew_member_id, period_date
    FROM violation_records JOIN week ON accepted AND fetched_at::DATE <= kpi_date
    WHERE period_date >= kpi_date - 30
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
    SELECT kpi_date, arg_min(vessel_id, seq) AS vessel_id,
           kind || ' ' || arg_max(status, seq) AS fact
    FROM statuses JOIN week ON accepted AND fetched_at::DATE <= kpi_date
    GROUP BY kpi_date, kind, id
    UNION ALL SELECT kpi_date, vessel_id, 'member' FROM members
    UNION ALL SELECT kpi_date, vessel_id, 'violation' FROM violations NATURAL JOIN members
    UNION ALL BY NAME
    SELECT kpi_date, vessel_id,
           IF(recorded_at = max(recorded_at) OVER (PARTITION BY kpi_date, component_id, vessel_id),
              hours_value, 0) AS newest,
           IF(recorded_at >= kpi_date - 7 + INTERVAL 3 HOUR,
              try_cast(hours_value - lag(hours_value) OVER (
                  PARTITION BY kpi_date, component_id ORDER BY recorded_at) AS DECIMAL(8, 2)),
              0) AS recent
    FROM readings
)
SELECT vessel_id, vessel_name, kpi_date,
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
FROM fleet LEFT JOIN facts USING (kpi_date, vessel_id)
GROUP BY ALL
