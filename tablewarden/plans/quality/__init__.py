"""Data quality audits, validation and repair for the hostel and registry databases."""
