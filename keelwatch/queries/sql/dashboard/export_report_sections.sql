SELECT 'summary' AS section, metric AS item, value FROM fleet_scorecard WHERE card_no <= 6
UNION ALL
SELECT section, 'rows', sum(row_count)::BIGINT
FROM stored_report_bundle
JOIN (VALUES ('jobs', 'maintenance'), ('certs', 'certificates'), ('violations', 'rest'),
             ('qhse', 'qhse'), ('parts', 'stock'), ('voyages', 'voyages'), ('crew', 'contracts')
     ) AS sections(report, section) USING (report)
GROUP BY section
