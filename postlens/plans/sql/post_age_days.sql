-- Each raw posting's age in days, and whether it is recent enough to keep.
WITH spelled AS (
    SELECT posting_id, post_date.replace('a ', '1 ').replace('zero', '0').replace('one', '1').replace('two', '2')
        .replace('three', '3').replace('four', '4').replace('five', '5').replace('six', '6').replace('seven', '7')
        .replace('eight', '8').replace('nine', '9').replace('ten', '10').replace('eleven', '11')
        .replace('twelve', '12') AS written
    FROM raw_postings
), counted AS (
    SELECT *, regexp_extract(written, '[^\s\v\x85\pZ]+') AS token,
        CASE WHEN regexp_full_match(token, '[0-9]{1,6}') THEN token::INTEGER END AS n
    FROM spelled
)
SELECT posting_id,
    CASE
        WHEN contains(lower(written), 'hour') THEN 0
        WHEN contains(lower(written), 'day') THEN n
        WHEN contains(lower(written), 'month') THEN 30 * n
        WHEN contains(lower(written), 'year') THEN 365 * n
    END AS age_days,
    coalesce(age_days <= 360, true) AS is_kept
FROM counted
