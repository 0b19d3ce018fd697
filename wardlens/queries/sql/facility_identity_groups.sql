WITH RECURSIVE contacts AS (
    SELECT DISTINCT provider_ccn, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone,
           nullif(upper(address), '') AS site, nullif(zip_code, '') AS zip
    FROM stg_provider
    WHERE provider_ccn != '000000'
), links(one, other) AS (
    SELECT a.provider_ccn, b.provider_ccn FROM contacts a JOIN contacts b USING (site, zip)
    UNION
    SELECT a.provider_ccn, b.provider_ccn FROM contacts a JOIN contacts b USING (phone)
    WHERE length(phone) = 10 AND phone != '0000000000'
), reach(provider_ccn, reached) AS (
    SELECT provider_ccn, provider_ccn FROM contacts
    UNION
    SELECT provider_ccn, other FROM reach JOIN links ON one = reached
)
SELECT provider_ccn, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY provider_ccn
