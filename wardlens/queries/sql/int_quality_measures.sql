SELECT md5(provider_ccn || '-' || measure_id || '-' || vintage) AS quality_measure_key,
       * EXCLUDE (measurement_start, measurement_end, vintage_date, vintage),
       score IS NULL AND footnote_code IS NOT NULL AS is_suppressed, COLUMNS('^(measurement_|vintage)')
FROM typed_measures
