SELECT *, 100 * matched / greatest(charge_providers, 1) AS match_pct, charge_providers - matched AS charge_only,
       roster_providers - matched AS roster_only, match_pct < 80 AS low_match_warning
FROM key_overlaps
QUALIFY row_number() OVER (ORDER BY release_year DESC, vintage DESC) = 1
