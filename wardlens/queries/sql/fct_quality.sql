SELECT m.* EXCLUDE (patients_returned, footnote_code, measurement_start, measurement_end, vintage_date, vintage),
       footnote_code, footnote_text, measurement_start, measurement_end, m.vintage_date, vintage
FROM int_quality_measures m
LEFT JOIN stg_footnotes USING (footnote_code, vintage)
