SELECT source, ref_id, installment_no, contract_no, national_id, reason FROM checked WHERE reason IS NOT NULL
