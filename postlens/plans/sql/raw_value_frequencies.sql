-- Every raw place and ownership value by frequency.
SELECT column_name, raw_value, count(*) AS n_postings,
    row_number() OVER (PARTITION BY column_name ORDER BY n_postings DESC, raw_value) AS freq_rank
FROM raw_postings UNPIVOT (raw_value FOR column_name IN (location, headquarter, ownership))
GROUP BY column_name, raw_value
