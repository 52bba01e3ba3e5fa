SELECT source_record_key, place::INTEGER AS author_position,
       authors[place].given AS given_name, authors[place].family AS family_name, authors[place].orcid AS orcid
FROM (SELECT source_record_key, authors, generate_subscripts(authors, 1) AS place FROM ${silver_works})
