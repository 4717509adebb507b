WITH versions AS (
  SELECT npi, entity_type_code, organization_name, last_name, first_name, middle_name, name_prefix, credential, gender_code, mailing_address_line1, mailing_address_line2, mailing_city, mailing_state, mailing_postal_code, mailing_country_code, address_line1, address_line2, city, state, postal_code, country_code, practice_phone, practice_fax, taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, taxonomy_code_4, taxonomy_code_5, taxonomy_code_6, taxonomy_code_7, taxonomy_code_8, taxonomy_code_9, taxonomy_code_10, taxonomy_code_11, taxonomy_code_12, taxonomy_code_13, taxonomy_code_14, taxonomy_code_15, primary_taxonomy_switch_1, primary_taxonomy_switch_2, primary_taxonomy_switch_3, primary_taxonomy_switch_4, primary_taxonomy_switch_5, primary_taxonomy_switch_6, primary_taxonomy_switch_7, primary_taxonomy_switch_8, primary_taxonomy_switch_9, primary_taxonomy_switch_10, primary_taxonomy_switch_11, primary_taxonomy_switch_12, primary_taxonomy_switch_13, primary_taxonomy_switch_14, primary_taxonomy_switch_15, license_number_1, license_state_1, license_number_2, license_state_2, license_number_3, license_state_3, is_sole_proprietor, is_organization_subpart, official_last_name, official_first_name, official_phone, enumeration_date, last_update_date, deactivation_reason_code, deactivation_date, reactivation_date, count(*) AS c FROM providers GROUP BY ALL
)
SELECT npi, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM versions GROUP BY npi HAVING sum(c) >= 2
