SELECT metric,
       list_position(['engine_hours', 'jobs_overdue', 'certs_critical', 'rest_violations_30d',
                      'qhse_overdue', 'parts_below_min', 'crew_onboard', 'voyages_active',
                      'contracts_expiring'], metric) AS card_no,
       value, value > 0 AND card_no NOT IN (1, 7, 8) AS alert,
       IF(card_no = 1, replace(format('{:,}', value), ',', ' '), value::VARCHAR) AS value_text
FROM (
    UNPIVOT (SELECT * EXCLUDE (scope, vessel_name, vessels, certs_expired)
             FROM fleet_summary WHERE scope = 'fleet')
    ON COLUMNS(*) INTO NAME metric VALUE value
)
