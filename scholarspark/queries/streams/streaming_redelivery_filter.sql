SELECT source_record_key, indexed_at, md5(raw_payload) AS payload_md5
FROM (SELECT DISTINCT source_record_key, indexed_at, raw_payload FROM staged_works)
