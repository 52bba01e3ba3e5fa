SELECT * EXCLUDE (broken_rules), array_to_string(broken_rules, ';') AS quarantine_reason
FROM ${judged_works}
WHERE len(broken_rules) > 0
