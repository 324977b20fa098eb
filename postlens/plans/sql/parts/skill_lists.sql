-- The rows of skill_texts with their skills read as a written list (skill_list) and as typed in a form (typed_list).
WITH matched AS (
    SELECT *,
        regexp_extract_all(skills, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$) AS quoted,
        skills.regexp_replace($$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$, 'None', 'g')
            .regexp_replace('[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?', 'None', 'g')
            .regexp_replace('[\t\n\r]', ' ', 'g')
            .regexp_full_match(' *\[ *(None( *, *None)* *,?)? *\] *') IS TRUE AS well_formed
    FROM skill_texts
), split AS (
    SELECT * EXCLUDE (quoted),
        if(well_formed, [regexp_replace(q[2:-2], '\\(.)', '\1', 'gs') FOR q IN quoted], string_split(skills, ','))
            AS items
    FROM matched
), normalized AS (
    SELECT * EXCLUDE (items),
        [lower(regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) FOR item IN items] AS typed_list
    FROM split
)
SELECT *, if(well_formed, typed_list, []) AS skill_list FROM normalized
