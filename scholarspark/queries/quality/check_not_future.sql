SELECT source_record_key, publisher, published_date, (published_date - DATE '2026-09-12')::INTEGER AS days_ahead
FROM ${silver_works}
WHERE days_ahead > 0
