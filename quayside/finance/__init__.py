"""Process landed finance data: report payloads, restated balances and payments."""
