SELECT vintage, measure_id, count(*) AS row_count, count(DISTINCT provider_ccn) AS providers,
       sum(star_rating * weight) / sum(weight) FILTER (star_rating IS NOT NULL) AS weighted_stars,
       sum(answer_percent * weight) / sum(weight) FILTER (answer_percent IS NOT NULL) AS weighted_percent,
       sum(linear_mean_value * weight) / sum(weight) FILTER (linear_mean_value IS NOT NULL) AS weighted_linear_mean,
       count(star_rating_footnote) FILTER (star_rating IS NULL) AS suppressed_stars,
       count(answer_percent_footnote) FILTER (answer_percent IS NULL) AS suppressed_percents,
       count(completed_surveys_footnote) FILTER (completed_surveys IS NULL) AS suppressed_counts,
       count(response_rate_footnote) FILTER (response_rate_percent IS NULL) AS suppressed_rates
FROM (SELECT *, if(completed_surveys > 0, completed_surveys, NULL) AS weight FROM stg_hcahps)
GROUP BY ALL
