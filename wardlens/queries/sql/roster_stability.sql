WITH presence AS (
    SELECT count(*) AS seen FROM (SELECT unnest(keys) AS provider FROM roster_key_sets) GROUP BY provider
)
SELECT vintages, (SELECT count(*) FROM presence WHERE seen = vintages) AS in_every,
       (SELECT count(*) FROM presence) AS in_any,
       (SELECT count(*) FROM presence WHERE seen < vintages) AS entered_or_exited
FROM (SELECT count(*) AS vintages FROM roster_key_sets)
WHERE vintages > 1
