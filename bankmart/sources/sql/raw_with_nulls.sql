SELECT if(COLUMNS(*) IN ${functions/missing_tokens}, NULL, COLUMNS(*)) FROM raw_transactions
