SELECT npi, entity_type_code, organization_name, last_name, first_name, address_line1, address_line2, city, state, postal_code, country_code, taxonomy_code_1, taxonomy_code_2, taxonomy_code_3, enumeration_date, last_update_date, deactivation_reason_code, deactivation_date, reactivation_date FROM (
  SELECT *, row_number() OVER (
    PARTITION BY npi
    ORDER BY CASE WHEN regexp_full_match(last_update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(last_update_date, '%m/%d/%Y') AS DATE) END DESC NULLS LAST, npi ASC NULLS LAST, entity_type_code ASC NULLS LAST, organization_name ASC NULLS LAST, last_name ASC NULLS LAST, first_name ASC NULLS LAST, middle_name ASC NULLS LAST, name_prefix ASC NULLS LAST, credential ASC NULLS LAST, gender_code ASC NULLS LAST, mailing_address_line1 ASC NULLS LAST, mailing_address_line2 ASC NULLS LAST, mailing_city ASC NULLS LAST, mailing_state ASC NULLS LAST, mailing_postal_code ASC NULLS LAST, mailing_country_code ASC NULLS LAST, address_line1 ASC NULLS LAST, address_line2 ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postal_code ASC NULLS LAST, country_code ASC NULLS LAST, practice_phone ASC NULLS LAST, practice_fax ASC NULLS LAST, taxonomy_code_1 ASC NULLS LAST, taxonomy_code_2 ASC NULLS LAST, taxonomy_code_3 ASC NULLS LAST, taxonomy_code_4 ASC NULLS LAST, taxonomy_code_5 ASC NULLS LAST, taxonomy_code_6 ASC NULLS LAST, taxonomy_code_7 ASC NULLS LAST, taxonomy_code_8 ASC NULLS LAST, taxonomy_code_9 ASC NULLS LAST, taxonomy_code_10 ASC NULLS LAST, taxonomy_code_11 ASC NULLS LAST, taxonomy_code_12 ASC NULLS LAST, taxonomy_code_13 ASC NULLS LAST, taxonomy_code_14 ASC NULLS LAST, taxonomy_code_15 ASC NULLS LAST, primary_taxonomy_switch_1 ASC NULLS LAST, primary_taxonomy_switch_2 ASC NULLS LAST, primary_taxonomy_switch_3 ASC NULLS LAST, primary_taxonomy_switch_4 ASC NULLS LAST, primary_taxonomy_switch_5 ASC NULLS LAST, primary_taxonomy_switch_6 ASC NULLS LAST, primary_taxonomy_switch_7 ASC NULLS LAST, primary_taxonomy_switch_8 ASC NULLS LAST, primary_taxonomy_switch_9 ASC NULLS LAST, primary_taxonomy_switch_10 ASC NULLS LAST, primary_taxonomy_switch_11 ASC NULLS LAST, primary_taxonomy_switch_12 ASC NULLS LAST, primary_taxonomy_switch_13 ASC NULLS LAST, primary_taxonomy_switch_14 ASC NULLS LAST, primary_taxonomy_switch_15 ASC NULLS LAST, license_number_1 ASC NULLS LAST, license_state_1 ASC NULLS LAST, license_number_2 ASC NULLS LAST, license_state_2 ASC NULLS LAST, license_number_3 ASC NULLS LAST, license_state_3 ASC NULLS LAST, is_sole_proprietor ASC NULLS LAST, is_organization_subpart ASC NULLS LAST, official_last_name ASC NULLS LAST, official_first_name ASC NULLS LAST, official_phone ASC NULLS LAST, enumeration_date ASC NULLS LAST, last_update_date ASC NULLS LAST, deactivation_reason_code ASC NULLS LAST, deactivation_date ASC NULLS LAST, reactivation_date ASC NULLS LAST
  ) AS rk
  FROM providers
) WHERE rk = 1
