WITH merged AS ${upsert_works},
rebuilt AS (WITH raw_works AS (FROM merged) FROM ${papers_by_month})
SELECT publication_month,
       if(old.paper_count IS NULL, 'added', if(new.paper_count IS NULL, 'removed', 'restated')) AS change_type,
       ifnull(old.paper_count, 0) AS papers_before, ifnull(new.paper_count, 0) AS papers_after,
       ifnull(old.total_citations, 0) AS citations_before, ifnull(new.total_citations, 0) AS citations_after
FROM ${papers_by_month} old FULL JOIN rebuilt new USING (publication_month)
WHERE papers_before <> papers_after OR citations_before <> citations_after
