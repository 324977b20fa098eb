-- The company facts of to_repair, with the ownership words of owners moved back to their column.
WITH moved AS (
    SELECT posting_id,
        CASE
            WHEN company_size IN (FROM owners) THEN company_size
            WHEN revenue IN (FROM owners) THEN revenue
            ELSE ownership
        END AS ownership,
        CASE WHEN contains(company_size, '€') OR company_size IN (FROM owners) THEN NULL ELSE company_size END AS staff,
        CASE WHEN contains(company_size, '€') THEN company_size WHEN contains(revenue, '€') THEN revenue END AS euros
    FROM to_repair
), plain AS (
    SELECT posting_id, ownership,
        regexp_replace(replace(staff, ',', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS staff,
        regexp_replace(translate(euros, '€,', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS euros
    FROM moved
)
SELECT posting_id, ownership,
    CASE WHEN regexp_full_match(staff, '[0-9]+') THEN staff::DOUBLE END AS company_size,
    CASE WHEN regexp_full_match(euros, '([0-9]+\.?[0-9]*|\.[0-9]+)[BM]?')
        THEN euros.replace('B', 'e9').replace('M', 'e6')::DOUBLE
    END AS revenue
FROM plain
