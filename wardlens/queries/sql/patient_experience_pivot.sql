SELECT * EXCLUDE (vintage, rows_seen) FROM stream_survey_pivot QUALIFY vintage = max(vintage) OVER ()
