SELECT part_name, vessel_name, count(*) AS stock_lines, sum(quantity)::BIGINT AS quantity,
       max(max(min_quantity)) OVER () AS threshold
FROM report_low_stock
GROUP BY part_name, vessel_name
