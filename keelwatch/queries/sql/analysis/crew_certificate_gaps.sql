SELECT cert_id, crew_member_id, m.vessel_id, cert_name, expires_at, contract_end,
       least(contract_end - expires_at, contract_end - DATE '2026-05-30' + 1)::INT AS uncovered_days
FROM load_certificates JOIN load_crew_members m USING (crew_member_id)
WHERE m.vessel_id IS NOT NULL AND contract_end >= '2026-05-30' AND expires_at < contract_end
