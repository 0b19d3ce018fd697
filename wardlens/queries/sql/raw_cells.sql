-- One row per cell of the raw tables, other than the label.
SELECT *
FROM (
    SELECT 'hospital_general_info', *
    FROM hospital_general_info UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'complications_deaths', * FROM complications_deaths UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'unplanned_visits', * FROM unplanned_visits UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'infections', * FROM infections UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'spending_per_patient', * FROM spending_per_patient UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'hcahps', * FROM hcahps UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'footnote_crosswalk', * FROM footnote_crosswalk UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (vintage)))
    UNION ALL
    SELECT 'inpatient_charges', * FROM inpatient_charges UNPIVOT INCLUDE NULLS (v FOR c IN (* EXCLUDE (release_year)))
) cells(table_name, label, column_name, value)
