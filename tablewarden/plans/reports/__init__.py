"""Revenue reports over the hostel database."""
