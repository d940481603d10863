SELECT national_id, contract_no, assigned_channel, team FROM ranked
