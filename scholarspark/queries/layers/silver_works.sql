SELECT * EXCLUDE (raw_payload, broken_rules) REPLACE (
    lower(trim(doi, ' ')) AS doi,
    trim(title, ' ') AS title,
    if(trim(publisher, ' ') <> '', trim(publisher, ' '), 'Unknown') AS publisher,
    if(trim(venue, ' ') <> '', trim(venue, ' '), 'Unknown') AS venue,
    ifnull(citation_count, 0) AS citation_count,
    ifnull(reference_count, 0) AS reference_count
)
FROM ${judged_works}
WHERE len(broken_rules) = 0
