WITH judged AS (
    SELECT *, CASE
        WHEN if(table_name = 'footnote_crosswalk', footnote, ifnull(facility_id, rndrng_prvdr_ccn)) IS NULL THEN 'key'
        WHEN table_name IN ('hospital_general_info', 'footnote_crosswalk') THEN 'kept'
        WHEN table_name = 'inpatient_charges' THEN if(as_integer(tot_dschrgs) > 0, 'kept', 'discharges')
        ELSE if(ifnull(measure_id, hcahps_measure_id) IS NULL, 'measure', 'kept')
    END AS fate
    FROM raw_rows
)
SELECT table_name, label, count(*) AS raw_rows, count(*) FILTER (fate = 'key') AS null_key,
       count(*) FILTER (fate = 'measure') AS null_measure, count(*) FILTER (fate = 'discharges') AS bad_discharges,
       if(table_name = 'footnote_crosswalk',
          raw_rows - null_key - count(DISTINCT [as_text(footnote), as_text(footnote_text)]) FILTER (fate = 'kept'),
          0) AS merged_repeats,
       count(*) FILTER (fate = 'kept') - merged_repeats AS staged_rows
FROM judged
GROUP BY table_name, label
