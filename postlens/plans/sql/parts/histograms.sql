-- Equal-width bins of x for each chart of charted (chart, bins, x).
WITH ranges AS (
    SELECT chart, bins, count(*) AS total, if(min(x) = max(x), 0.5, 0) AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi, (hi - lo) / bins AS width
    FROM charted
    GROUP BY chart, bins
), counts AS (
    SELECT chart, least(floor(bins * (x - lo) / (hi - lo)), bins - 1)::INTEGER AS bin_no, count(*) AS k
    FROM charted JOIN ranges USING (chart, bins)
    GROUP BY ALL
)
SELECT chart, bin_no, lo + bin_no * width AS bin_low, lo + (bin_no + 1) * width AS bin_high, coalesce(k, 0) AS n,
    n / width / total AS density
FROM (SELECT *, unnest(range(bins))::INTEGER AS bin_no FROM ranges) LEFT JOIN counts USING (chart, bin_no)
