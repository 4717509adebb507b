SELECT nullif(npi, '') AS npi,
       nullif(entity_type_code, '') AS entity_type_code,
       nullif(organization_name, '') AS organization_name,
       nullif(last_name, '') AS last_name,
       nullif(first_name, '') AS first_name,
       nullif(credential, '') AS credential,
       nullif(mailing_address_line1, '') AS mailing_address_line1,
       nullif(mailing_city, '') AS mailing_city,
       nullif(address_line1, '') AS address_line1,
       nullif(address_line2, '') AS address_line2,
       nullif(city, '') AS city,
       nullif(state, '') AS state,
       nullif(postal_code, '') AS postal_code,
       nullif(country_code, '') AS country_code,
       nullif(practice_phone, '') AS practice_phone,
       nullif(taxonomy_code_1, '') AS taxonomy_code_1,
       nullif(primary_taxonomy_switch_1, '') AS primary_taxonomy_switch_1,
       nullif(enumeration_date, '') AS enumeration_date,
       nullif(last_update_date, '') AS last_update_date,
       nullif(deactivation_date, '') AS deactivation_date,
       nullif(reactivation_date, '') AS reactivation_date
FROM providers
