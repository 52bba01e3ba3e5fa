SELECT layer, table_name, row_count, count(check_name) AS check_count, count(*) FILTER (NOT passed) AS failed_checks
FROM ${materialize_layers} LEFT JOIN ${quality_gate} USING (table_name)
GROUP BY ALL
