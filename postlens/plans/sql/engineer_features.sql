-- The cleaned table; ownership words are learned from the postings that are kept.
WITH to_repair AS {{parts/recent}}, owners AS (SELECT ownership FROM to_repair)
FROM {{parts/cleaned}}
