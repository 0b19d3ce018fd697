SELECT footnote_code, footnote_text, min(vintage) AS first_vintage, max(vintage) AS last_vintage,
       count(*) AS vintage_count, count(*) OVER (PARTITION BY footnote_code) AS definitions
FROM stg_footnotes
WHERE footnote_text IS NOT NULL
GROUP BY footnote_code, footnote_text
QUALIFY definitions > 1
