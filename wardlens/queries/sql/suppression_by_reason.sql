WITH reasons AS (
    SELECT *, unnest(list_distinct([as_text(piece) FOR piece IN split(footnote_code, ',')])) AS reason_code
    FROM (SELECT *, count(*) OVER (PARTITION BY vintage, measure_domain) AS domain_rows FROM int_quality_measures)
    WHERE is_suppressed
)
SELECT vintage, measure_domain, reason_code,
       (SELECT min(footnote_text) FROM stg_footnotes f WHERE f.footnote_code = reason_code AND f.vintage = r.vintage)
           AS reason_text,
       count(*) AS suppressed_rows, count(DISTINCT provider_ccn) AS providers,
       100 * count(*) / any_value(domain_rows) AS pct_of_domain_rows
FROM reasons r
GROUP BY vintage, measure_domain, reason_code
