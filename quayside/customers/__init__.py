"""A unified view of each customer across the database, the CRM and the document library."""
