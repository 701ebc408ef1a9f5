SELECT * FROM accounts
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY loaded_at DESC) = 1
