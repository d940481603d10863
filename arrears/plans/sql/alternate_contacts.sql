SELECT k.national_id, kind, contact, count(DISTINCT loan_id) + count(DISTINCT card_id) AS n_records,
       count(loan_id) > 0 AS in_loan, count(card_id) > 0 AS in_card,
       bool_or(contact IN (regexp_replace(d.phone, '^\s+|\s+$', '', 'g')) AND kind = 'phone'
               OR contact IN (lower(regexp_replace(d.email, '^\s+|\s+$', '', 'g'))) AND kind = 'email'
               OR contact IN (regexp_replace(d.address, '^\s+|\s+$', '', 'g')) AND kind = 'address') IS TRUE AS is_current
FROM (
    SELECT regexp_replace(national_id, '^\s+|\s+$', '', 'g') AS national_id, loan_id, card_id, kind,
           nullif(regexp_replace(CASE kind WHEN 'email' THEN lower(email) WHEN 'phone' THEN phone ELSE address END, '^\s+|\s+$', '', 'g'), '') AS contact
    FROM (SELECT national_id, customer_id AS loan_id, NULL AS card_id, phone, email, address FROM cb_customer
          UNION ALL SELECT national_id, NULL, cc_user_id, mobile_number, email_address, address FROM cc_user),
         (VALUES ('phone'), ('email'), ('address')) kinds(kind)) k
JOIN dim_customer d ON d.national_id = k.national_id
WHERE contact IS NOT NULL AND k.national_id IN (SELECT national_id FROM latest)
GROUP BY ALL
