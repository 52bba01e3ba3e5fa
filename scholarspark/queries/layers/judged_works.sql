-- Each Bronze row with the list of rules that it breaks.
SELECT *, list_filter([
    if(doi IS NULL, 'missing_doi', NULL),
    if(regexp_full_match(coalesce(title, ''), ' *'), 'missing_title', NULL),
    if(published_date IS NULL, 'missing_or_invalid_date', NULL),
    if(published_date < DATE '1900-01-01' OR published_date > DATE '2026-12-31', 'date_out_of_range', NULL),
    if(citation_count < 0, 'negative_citation_count', NULL),
    if(reference_count < 0, 'negative_reference_count', NULL)
], lambda rule: rule IS NOT NULL) AS broken_rules
FROM raw_works
