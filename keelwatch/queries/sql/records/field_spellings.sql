-- The service's names for each field, by priority. "x*" stands for x, then x with a capital.
SELECT feed, field, kind,
       flatten([CASE WHEN s LIKE '%*' THEN [s[:-2], upper(s[1]) || s[2:-2]] ELSE [s] END
                FOR s IN string_split(listed, ' ')]) AS spellings
FROM (VALUES
    ('raw_vessels', 'vessel_id', 'id', 'vesselId* id* Number number'),
    ('raw_vessels', 'name', 'text', 'name* vesselName*'),
    ('raw_vessels', 'imo_number', 'text', 'imoNumber IMONumber imo Number number'),
    ('raw_vessels', 'flag', 'text', 'flag* flagState'),
    ('raw_components', 'component_id', 'id', 'componentId* id*'),
    ('raw_components', 'name', 'text', 'name* componentName'),
    ('raw_components', 'code', 'text', 'code* componentCode'),
    ('raw_components', 'component_type', 'text', 'type* componentType'),
    ('raw_components', 'is_counter', 'flag', 'isCounter* hasCounter'),
    ('raw_running_hours', 'component_id', 'id', 'componentId*'),
    ('raw_running_hours', 'recorded_at', 'time', 'date* recordedAt* timestamp'),
    ('raw_running_hours', 'hours_value', 'number', 'hours* value* runningHours'),
    ('raw_jobs', 'job_id', 'id', 'jobId* id*'),
    ('raw_jobs', 'component_id', 'id', 'componentId*'),
    ('raw_jobs', 'job_name', 'text', 'name* jobName description'),
    ('raw_jobs', 'due_date', 'date', 'dueDate* nextDueDate*'),
    ('raw_jobs', 'closed_at', 'time', 'closedDate* doneDate completedAt'),
    ('raw_jobs', 'maintenance_type', 'text', 'type* maintenanceType'),
    ('raw_jobs', 'hours_at_due', 'number', 'hoursAtDue*'),
    ('raw_certificates', 'cert_id', 'id', 'certificateId* id*'),
    ('raw_certificates', 'crew_member_id', 'id', 'crewMemberId*'),
    ('raw_certificates', 'cert_type', 'text', 'type* certificateType certType'),
    ('raw_certificates', 'cert_name', 'text', 'name* certificateName'),
    ('raw_certificates', 'issued_at', 'date', 'issueDate* issuedDate validFrom'),
    ('raw_certificates', 'expires_at', 'date', 'expiryDate* expireDate validTo'),
    ('raw_crew', 'crew_member_id', 'id', 'crewMemberId* id*'),
    ('raw_crew', 'vessel_id', 'id', 'vesselId*'),
    ('raw_crew', 'first_name', 'text', 'firstName*'),
    ('raw_crew', 'last_name', 'text', 'lastName*'),
    ('raw_crew', 'rank', 'text', 'rank* rankName'),
    ('raw_crew', 'nationality', 'text', 'nationality*'),
    ('raw_crew', 'contract_start', 'date', 'contractStart'),
    ('raw_crew', 'contract_end', 'date', 'contractEnd'),
    ('raw_contracts', 'contract_start', 'date', 'startDate*'),
    ('raw_contracts', 'contract_end', 'date', 'endDate*'),
    ('raw_rest_hours', 'crew_member_id', 'id', 'crewMemberId*'),
    ('raw_rest_hours', 'period_date', 'date', 'date* period*'),
    ('raw_rest_hours', 'rest_hours_actual', 'number', 'restHours* hoursRest actualRestHours'),
    ('raw_voyages', 'voyage_id', 'id', 'voyageId* id*'),
    ('raw_voyages', 'departure_port', 'text', 'departurePort* from'),
    ('raw_voyages', 'arrival_port', 'text', 'arrivalPort* to'),
    ('raw_voyages', 'departure_date', 'time', 'departureDate* startDate'),
    ('raw_voyages', 'arrival_date', 'time', 'arrivalDate* endDate'),
    ('raw_voyages', 'voyage_type', 'text', 'type* voyageType'),
    ('raw_stock', 'part_id', 'id', 'partId* id*'),
    ('raw_stock', 'part_name', 'text', 'name* partName'),
    ('raw_stock', 'part_number', 'text', 'partNumber* number'),
    ('raw_stock', 'quantity', 'number', 'quantity* stockQuantity qty'),
    ('raw_stock', 'min_quantity', 'number', 'minimumQuantity* minStock'),
    ('raw_stock', 'unit', 'text', 'unit*'),
    ('raw_qhse', 'report_id', 'id', 'reportId* id*'),
    ('raw_qhse', 'report_type', 'text', 'type* reportType'),
    ('raw_qhse', 'title', 'text', 'title* name*'),
    ('raw_qhse', 'due_date', 'date', 'dueDate*'),
    ('raw_qhse', 'closed_at', 'time', 'closedDate* completedAt'),
    ('raw_qhse', 'priority', 'text', 'priority*')
) AS spec(feed, field, kind, listed)
