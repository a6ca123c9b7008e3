SELECT * FROM invoice_changes
