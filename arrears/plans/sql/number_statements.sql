SELECT statement_id, card_account_id, statement_date, installment_no FROM numbered_statements
