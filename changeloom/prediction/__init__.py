"""Models trained on the change log for capacity planning and session gap tuning."""
