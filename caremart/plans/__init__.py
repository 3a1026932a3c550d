"""Domain plans: admissions, staff, census, presence and learned models."""
