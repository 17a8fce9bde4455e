SELECT part_id, count(*) FILTER (below_minimum) AS vessels_short,
       (-sum(spare) FILTER (below_minimum))::BIGINT AS shortfall,
       coalesce(sum(spare) FILTER (spare > 0), 0)::BIGINT AS surplus,
       greatest(shortfall - surplus, 0) AS to_order,
       first(vessel_id ORDER BY spare DESC, vessel_id) FILTER (spare > 0) AS best_donor
FROM (SELECT *, quantity::BIGINT - min_quantity AS spare FROM load_parts)
GROUP BY part_id
HAVING bool_or(below_minimum)
