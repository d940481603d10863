SELECT national_id, full_name, phone, email, address, has_mortgage, has_credit_card, source_cif, source_cc_user_id FROM dim_customer
