SELECT source, ref_id, installment_no, contract_no, product_code, branch_raw, balance, national_id FROM owned
