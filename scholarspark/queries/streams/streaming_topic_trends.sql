WITH merged AS ${upsert_works}
SELECT * FROM (WITH raw_works AS (FROM merged) FROM ${topic_trends})
