SELECT scope_id, make_timestamp(epoch_us(indexed_at))::DATE AS indexed_day, count(*) AS deliveries,
       count(*) - count(doi) AS missing_doi_rows, max(indexed_at) AS latest_indexed_at,
       floor(max(epoch_us(received_at) - epoch_us(indexed_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM staged_works
WHERE indexed_at IS NOT NULL
GROUP BY scope_id, indexed_day
