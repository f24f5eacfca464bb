select interval 0 hours as span
