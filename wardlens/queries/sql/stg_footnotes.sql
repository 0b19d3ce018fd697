SELECT DISTINCT as_text(footnote) AS footnote_code, as_text(footnote_text) AS footnote_text,
       vintage::DATE AS vintage_date, vintage
FROM footnote_crosswalk
WHERE footnote IS NOT NULL
