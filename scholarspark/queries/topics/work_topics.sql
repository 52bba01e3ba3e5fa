-- Each valid work once for every named topic that it has.
SELECT topic, w.*
FROM (SELECT DISTINCT source_record_key, topic FROM ${topic_matches} WHERE topic IS NOT NULL)
JOIN ${dated_works} w USING (source_record_key)
