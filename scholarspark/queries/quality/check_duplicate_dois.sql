SELECT repeated_value AS doi, duplicate_count FROM ${check_unique} WHERE table_name = 'raw_works'
