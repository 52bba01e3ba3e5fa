WITH seen AS ${observations},
compared AS (
    SELECT new.arrival_id, new.source_record_key, old.step IS NULL AS is_new,
           concat_ws(',',
               if(new.doi IS DISTINCT FROM old.doi, 'doi', NULL),
               if(new.title IS DISTINCT FROM old.title, 'title', NULL),
               if(new.publisher IS DISTINCT FROM old.publisher, 'publisher', NULL),
               if(new.venue IS DISTINCT FROM old.venue, 'venue', NULL),
               if(new.work_type IS DISTINCT FROM old.work_type, 'work_type', NULL),
               if(new.published_date IS DISTINCT FROM old.published_date, 'published_date', NULL),
               if(new.citation_count IS DISTINCT FROM old.citation_count, 'citation_count', NULL),
               if(new.reference_count IS DISTINCT FROM old.reference_count, 'reference_count', NULL),
               if(new.subjects IS DISTINCT FROM old.subjects, 'subjects', NULL),
               if(new.authors IS DISTINCT FROM old.authors, 'authors', NULL),
               if(new.source_url IS DISTINCT FROM old.source_url, 'source_url', NULL)) AS differing,
           ifnull(new.citation_count, 0) - ifnull(old.citation_count, 0) AS delta,
           ifnull(new.indexed_at < old.indexed_at, false) AS is_stale
    FROM seen new LEFT JOIN seen old ON old.source_record_key = new.source_record_key AND old.step = new.step - 1
    WHERE new.arrival_id IS NOT NULL
)
SELECT arrival_id, source_record_key, if(is_new, 'insert', if(differing = '', 'unchanged', 'update')) AS change_type,
       if(is_new, '', differing) AS changed_columns, if(is_new, NULL, delta) AS citation_delta, is_stale
FROM compared
