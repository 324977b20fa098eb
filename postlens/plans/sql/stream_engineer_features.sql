-- The cleaned table with a fixed list of ownership words.
WITH to_repair AS {{parts/recent}}, owners AS (VALUES ('Public'), ('Private'))
FROM {{parts/cleaned}}
