"""Process landed CRM response pages: current records, account hierarchy and pull validation."""
